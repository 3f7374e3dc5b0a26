-- Adds the typed figures to `input`, which has them as `effectifs_raw` and `ips_raw`.
SELECT *,
       CASE WHEN regexp_full_match(trim(effectifs_raw, ' '), '-?[0-9]{1,9}')
            THEN CAST(effectifs_raw AS INTEGER) END AS effectifs,
       CASE WHEN regexp_full_match(trim(ips_raw, ' '), '-?[0-9]{1,9}([.,][0-9]+)?')
            THEN CAST(replace(ips_raw, ',', '.') AS DOUBLE) END AS ips_indice
FROM input
