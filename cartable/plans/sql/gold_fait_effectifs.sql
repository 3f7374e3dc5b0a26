SELECT effectifs, academie, departement, nom_etablissement, ips_indice, categorie_ips FROM {gold_enriched_schools}
