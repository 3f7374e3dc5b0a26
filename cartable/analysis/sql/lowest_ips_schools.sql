SELECT departement, niveau, annee,
       (row_number() OVER (peers ORDER BY ips_indice, effectifs DESC, uai))::INTEGER AS rank_no,
       uai, nom_etablissement, nom_commune, effectifs, ips_indice, avg(ips_indice) OVER peers AS group_ips
FROM {dedup_school_years}
WINDOW peers AS (PARTITION BY departement, niveau, annee)
QUALIFY rank_no <= 10
