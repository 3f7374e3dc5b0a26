SELECT file_name, line_no, CASE WHEN starts_with(file_name, 'ips/college') THEN 'college' ELSE 'ecole' END AS niveau,
       v[1] AS rentree_scolaire, v[2] AS academie, v[3] AS code_du_departement, v[4] AS departement, v[5] AS uai,
       v[6] AS nom_etablissement, v[7] AS code_insee, v[8] AS nom_commune, v[9] AS secteur, v[10] AS effectifs,
       v[11] AS ips
FROM (
    SELECT *, [nullif(fields[list_position(names, wanted)], '') FOR wanted IN required] AS v
    FROM {judged_lines}
    WHERE reason IS NULL
)
