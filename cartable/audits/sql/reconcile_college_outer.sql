SELECT CASE WHEN in_index AND in_enrolment THEN 'both' WHEN in_index THEN 'ips_only' ELSE 'effectifs_only' END
           AS match_status,
       * EXCLUDE (in_index, in_enrolment)
FROM (SELECT COLUMNS(*) AS "ips_college_\0", true AS in_index FROM ips_college)
FULL JOIN (SELECT COLUMNS(*) AS "effectifs_college_\0", true AS in_enrolment FROM effectifs_college)
  ON ips_college_departement = effectifs_college_departement
 AND coalesce(ips_college_nom_commune, '') = coalesce(effectifs_college_patronyme, '')
