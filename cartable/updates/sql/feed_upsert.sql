WITH winners AS (SELECT * FROM {winning_changes})
SELECT niveau, uai, annee, effectifs, ips_indice, academie, code_departement, departement, nom_etablissement,
       code_insee, nom_commune, secteur, categorie_ips, message_id
FROM winners
WHERE op = 'upsert'
UNION ALL
SELECT *, NULL FROM {dedup_school_years} ANTI JOIN winners USING (niveau, uai, annee)
