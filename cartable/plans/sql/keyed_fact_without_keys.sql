SELECT nom_etablissement, academie, departement, secteur, ips_indice, categorie_ips, code_insee, nom_commune,
       code_departement, rentree_scolaire, sum(effectifs)::BIGINT AS total_eleves, count(*) AS source_rows
FROM {gold_enriched_schools}
GROUP BY ALL
