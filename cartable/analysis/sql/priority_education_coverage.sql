SELECT annee, niveau, academie, count(*) AS schools, count(*) FILTER (low) AS low_schools,
       count(*) FILTER (priority) AS priority_schools, count(*) FILTER (low AND priority) AS covered_schools,
       sum(if(low AND NOT priority, nombre_eleves, 0))::BIGINT AS uncovered_eleves,
       covered_schools / nullif(low_schools, 0) AS coverage
FROM (SELECT *, categorie_ips = 'Faible' AS low, education_prioritaire <> 'HORS EP' AS priority FROM {paired_records})
WHERE education_prioritaire IN ('REP', 'REP+', 'HORS EP')
GROUP BY annee, niveau, academie
