-- uses: entry_comparisons
SELECT * FROM entry_comparisons WHERE change_kind IS NOT NULL
