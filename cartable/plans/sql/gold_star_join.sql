SELECT rentree_scolaire, code_insee, code_departement, nom_commune, ips_indice, categorie_ips, nom_etablissement,
       academie, departement, secteur, uai, effectifs
FROM {gold_enriched_schools}
JOIN {gold_dim_ecole} USING (nom_etablissement, academie, departement, secteur)
JOIN {gold_dim_ips} USING (ips_indice, categorie_ips)
JOIN {gold_dim_geo} USING (code_insee, nom_commune, code_departement)
JOIN {gold_dim_date} USING (rentree_scolaire)
