WITH needs AS (
    SELECT *, ceil((nombre_eleves + if(
        education_prioritaire IN ('REP', 'REP+'), greatest(eleves_cp, 0)::BIGINT + greatest(eleves_ce1, 0), 0
    )) / 24) AS needed
    FROM {paired_records}
    WHERE nombre_classes > 0
)
SELECT annee, academie, categorie_ips, count(*) AS schools, count(*) FILTER (needed > nombre_classes) AS schools_short,
       sum(nombre_classes)::BIGINT AS total_classes, sum(needed)::BIGINT AS classes_needed,
       sum(greatest(needed - nombre_classes, 0))::BIGINT AS classes_missing,
       sum(greatest(nombre_classes - needed, 0))::BIGINT AS classes_spare
FROM needs
GROUP BY annee, academie, categorie_ips
