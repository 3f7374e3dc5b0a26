SELECT DISTINCT ips_indice, categorie_ips FROM {gold_enriched_schools}
