SELECT niveau, annee, count(ips_indice) AS index_records, count(nombre_eleves) AS enrolment_records,
       count(*) FILTER (match_status = 'both') AS paired_records
FROM {reconcile_by_uai}
GROUP BY niveau, annee
