WITH agreed AS (
    SELECT niveau, uai,
           CASE WHEN count(DISTINCT nullif(COLUMNS(* EXCLUDE (niveau, uai)), '')) = 1
                THEN max(COLUMNS(* EXCLUDE (niveau, uai))) END AS "\0"
    FROM {raw_index}
    WHERE uai <> ''
    GROUP BY niveau, uai
), filled AS (
    SELECT niveau, i.rentree_scolaire,
           coalesce(i.academie, a.academie) AS academie,
           coalesce(i.code_departement, a.code_departement) AS code_departement,
           coalesce(i.departement, a.departement) AS departement,
           uai,
           coalesce(i.nom_etablissement, a.nom_etablissement) AS nom_etablissement,
           coalesce(i.code_insee, a.code_insee) AS code_insee,
           coalesce(i.nom_commune, a.nom_commune) AS nom_commune,
           coalesce(i.secteur, a.secteur) AS secteur,
           effectifs, ips_indice, null_columns AS filled_columns
    FROM {index_faults} AS i
    JOIN agreed AS a USING (niveau, uai)
    WHERE null_columns <> ''
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
