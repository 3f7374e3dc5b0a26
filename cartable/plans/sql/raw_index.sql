SELECT 'ecole' AS niveau, rentree_scolaire, academie, code_du_departement AS code_departement, departement, uai,
       nom_etablissement, code_insee, nom_commune, secteur, effectifs AS effectifs_raw, ips AS ips_raw
FROM ips_ecole
UNION ALL
SELECT 'college', rentree_scolaire, academie, code_du_departement, departement, uai,
       nom_etablissment, code_insee, nom_commune, secteur, effectifs, ips
FROM ips_college
