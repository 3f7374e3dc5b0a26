SELECT CASE WHEN in_index AND in_enrolment THEN 'both' WHEN in_index THEN 'ips_only' ELSE 'effectifs_only' END
           AS match_status,
       * EXCLUDE (in_index, in_enrolment)
FROM (SELECT COLUMNS(*) AS "ips_ecole_\0", true AS in_index FROM ips_ecole)
FULL JOIN (SELECT COLUMNS(*) AS "effectifs_ecole_\0", true AS in_enrolment FROM effectifs_ecole)
  ON ips_ecole_nom_etablissement = effectifs_ecole_denomination_principale
 AND ips_ecole_departement = effectifs_ecole_departement
 AND coalesce(ips_ecole_nom_commune, '') = coalesce(effectifs_ecole_patronyme, '')
