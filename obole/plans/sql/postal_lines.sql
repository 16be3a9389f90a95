SELECT line_no,
       nullif(nullif(co_postl, ''), 'NA') AS code_postal,
       nullif(nullif(co_circ, ''), 'NA') AS co_circ,
       nullif(nullif(nm_circ, ''), 'NA') AS nm_circ,
       nullif(nullif(nm_mun, ''), 'NA') AS nm_mun,
       nullif(nullif(nm_ra, ''), 'NA') AS nm_ra
FROM postal_districts
