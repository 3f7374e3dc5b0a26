SELECT rentree_scolaire AS "Rentrée scolaire", code_insee AS "Code INSEE de la commune",
       code_departement AS "Code département", nom_commune AS "Nom de la commune", ips_indice AS "IPS_Indice",
       categorie_ips AS "Categorie_IPS", nom_etablissement AS "Nom de l'établissement", academie AS "Académie",
       departement AS "Département", secteur AS "Secteur", uai AS "UAI", effectifs AS "Effectifs"
FROM {gold_star_join}
