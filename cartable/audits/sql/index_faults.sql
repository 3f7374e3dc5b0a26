-- Each index row, raw and typed, with the names of the columns that are null after typing.
SELECT *, concat_ws(',',
    CASE WHEN rentree_scolaire IS NULL THEN 'rentree_scolaire' END,
    CASE WHEN academie IS NULL THEN 'academie' END,
    CASE WHEN code_departement IS NULL THEN 'code_departement' END,
    CASE WHEN departement IS NULL THEN 'departement' END,
    CASE WHEN uai IS NULL THEN 'uai' END,
    CASE WHEN nom_etablissement IS NULL THEN 'nom_etablissement' END,
    CASE WHEN code_insee IS NULL THEN 'code_insee' END,
    CASE WHEN nom_commune IS NULL THEN 'nom_commune' END,
    CASE WHEN secteur IS NULL THEN 'secteur' END,
    CASE WHEN effectifs IS NULL THEN 'effectifs' END,
    CASE WHEN ips_indice IS NULL THEN 'ips_indice' END
) AS null_columns
FROM {raw_index | typed}
