-- The greatest usable row of `input` per school and year.
SELECT niveau, uai, annee, effectifs, ips_indice, academie, code_departement, departement, nom_etablissement,
       code_insee, nom_commune, secteur
FROM input
WHERE COLUMNS(*) IS NOT NULL AND effectifs > 0
QUALIFY row_number() OVER (
    PARTITION BY niveau, uai, annee
    ORDER BY effectifs DESC, ips_indice DESC, academie DESC, code_departement DESC, departement DESC,
             nom_etablissement DESC, code_insee DESC, nom_commune DESC, secteur DESC
) = 1
