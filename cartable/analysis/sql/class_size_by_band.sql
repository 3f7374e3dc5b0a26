SELECT annee, academie, categorie_ips, count(*) AS schools, sum(nombre_eleves)::BIGINT AS total_eleves,
       sum(nombre_classes)::BIGINT AS total_classes, total_eleves / total_classes AS class_size,
       max(nombre_eleves / nombre_classes) AS max_class_size,
       count(*) FILTER (nombre_classes = 1) AS single_class_schools
FROM {paired_records}
WHERE nombre_classes > 0
GROUP BY annee, academie, categorie_ips
