WITH steps AS (
    SELECT later.annee, p.academie, p.categorie_ips, later.nombre_classes - p.nombre_classes AS classes,
           later.nombre_eleves - p.nombre_eleves AS pupils
    FROM {paired_records} AS p
    JOIN {dedup_enrolment} AS later ON later.niveau = p.niveau AND later.uai = p.uai AND later.annee = p.annee + 1
    WHERE p.nombre_classes > 0 AND later.nombre_classes > 0
)
SELECT annee, academie, categorie_ips, count(*) AS schools, sum(greatest(classes, 0))::BIGINT AS classes_opened,
       sum(greatest(-classes, 0))::BIGINT AS classes_closed, sum(pupils)::BIGINT AS pupil_change,
       count(*) FILTER (classes < 0 AND pupils > 0) AS closed_while_growing
FROM steps
GROUP BY ALL
