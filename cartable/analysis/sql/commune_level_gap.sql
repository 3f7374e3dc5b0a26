SELECT code_insee, annee, first(nom_commune ORDER BY uses DESC, nom_commune) AS nom_commune,
       count(*) FILTER (niveau = 'ecole') AS ecoles,
       count(*) FILTER (niveau = 'college') AS colleges,
       sum(if(niveau = 'ecole', effectifs, 0))::BIGINT AS ecole_eleves,
       sum(if(niveau = 'college', effectifs, 0))::BIGINT AS college_eleves,
       sum(ips_indice * effectifs) FILTER (niveau = 'ecole') / ecole_eleves AS ecole_ips,
       sum(ips_indice * effectifs) FILTER (niveau = 'college') / college_eleves AS college_ips,
       college_ips / nullif(ecole_ips, 0) AS ips_ratio
FROM (SELECT *, count(*) OVER (PARTITION BY code_insee, annee, nom_commune) AS uses FROM {dedup_school_years})
WHERE code_insee <> ''
GROUP BY code_insee, annee
