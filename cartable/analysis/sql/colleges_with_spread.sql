SELECT * EXCLUDE (ecart_type_ips) RENAME (effectifs AS effectifs_raw, ips AS ips_raw),
       CASE WHEN regexp_full_match(trim(ecart_type_ips, ' '), '-?[0-9]{1,9}([.,][0-9]+)?')
            THEN CAST(replace(ecart_type_ips, ',', '.') AS DOUBLE) END AS ips_spread
FROM ips_college
