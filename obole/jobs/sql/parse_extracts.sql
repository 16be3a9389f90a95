-- uses: download_rows
SELECT * EXCLUDE (verdict) FROM download_rows WHERE verdict = 'accepted'
