-- uses: distinct_donors
-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per character.
WITH pairs AS (
    SELECT code_postal, a.nom_prenom AS name_a, b.nom_prenom AS name_b,
           lower(trim(a.nom_prenom, ' ')) AS x, lower(trim(b.nom_prenom, ' ')) AS y
    FROM distinct_donors a JOIN distinct_donors b USING (code_postal)
    WHERE a.nom_prenom < b.nom_prenom AND abs(length(x) - length(y)) <= 2
), alphabets AS (
    SELECT *, array_to_string(list_sort(list_distinct(string_split(x || y, ''))), '') AS used,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INT)), '') AS narrow
    FROM pairs
)
SELECT code_postal, name_a, name_b,
       levenshtein(translate(x, used, narrow), translate(y, used, narrow))::INT AS distance
FROM alphabets
WHERE distance <= 2
