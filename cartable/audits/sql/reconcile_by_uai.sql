SELECT niveau, uai, annee,
       CASE WHEN effectifs IS NULL THEN 'effectifs_only' WHEN nombre_eleves IS NULL THEN 'ips_only' ELSE 'both' END
           AS match_status,
       coalesce(i.academie, e.academie) AS academie, coalesce(i.departement, e.departement) AS departement,
       effectifs, ips_indice, categorie_ips, nombre_eleves, nombre_classes, education_prioritaire,
       effectifs::BIGINT - nombre_eleves AS pupil_gap
FROM {dedup_school_years} AS i
FULL JOIN {dedup_enrolment} AS e USING (niveau, uai, annee)
