-- uses: switcher_text_parts
SELECT report_date, left(concat(heading, body, footer), 276) AS digest
FROM switcher_text_parts
