-- uses: amounts_digest, donors_digest, switchers_digest
SELECT *, length(digest)::INT AS n_chars FROM (
    SELECT 'amounts' AS kind, * FROM amounts_digest
    UNION ALL SELECT 'donors', * FROM donors_digest
    UNION ALL SELECT 'switchers', * FROM switchers_digest
)
