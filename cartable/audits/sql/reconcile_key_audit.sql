WITH sides AS (
    SELECT niveau, departement, if(niveau = 'ecole', nom_etablissement, '') AS name_key,
           coalesce(nom_commune, '') AS place_key, true AS in_index
    FROM {raw_index}
    UNION ALL
    SELECT niveau, departement, if(niveau = 'ecole', denomination_principale, ''), coalesce(patronyme, ''), false
    FROM {enrolment}
)
SELECT niveau, departement, name_key, place_key,
       count(*) FILTER (in_index) AS ips_rows,
       count(*) FILTER (NOT in_index) AS effectifs_rows,
       ips_rows > 0 AND effectifs_rows > 0 AND departement IS NOT NULL AND name_key IS NOT NULL AS is_matched,
       if(is_matched, ips_rows * effectifs_rows, ips_rows + effectifs_rows) AS joined_rows
FROM sides
GROUP BY niveau, departement, name_key, place_key
