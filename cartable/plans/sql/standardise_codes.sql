WITH tidied AS (
    SELECT niveau, effectifs, ips_indice,
           nullif(upper(trim(regexp_replace(
               nfc_normalize(COLUMNS(* EXCLUDE (niveau, effectifs, ips_indice))),
               '[ \t\n\v\f\r\x{85}\x{A0}\x{2007}\x{2028}\x{2029}\x{202F}]+', ' ', 'g'
           ), ' ')), '') AS "\0"
    FROM {standardise_ips}
)
SELECT niveau,
       TRY_CAST(regexp_extract(rentree_scolaire, '^[0-9]{4}') AS INTEGER) AS annee,
       academie,
       repeat('0', 3 - length(code_departement)) || code_departement AS code_departement,
       departement, uai, nom_etablissement,
       repeat('0', 9 - length(code_insee)) || code_insee AS code_insee,
       nom_commune,
       CASE WHEN secteur LIKE 'PUBLIC%' THEN 'PUBLIC' WHEN secteur LIKE 'PRIV%' THEN 'PRIVE' END AS secteur,
       effectifs, ips_indice
FROM tidied
