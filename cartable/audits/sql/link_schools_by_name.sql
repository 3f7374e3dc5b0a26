-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per different character.
WITH names AS (
    SELECT DISTINCT departement, nom_commune, nom_etablissement
    FROM ips_ecole
    WHERE departement <> '' AND nom_commune <> '' AND nom_etablissement <> ''
), candidates AS (
    SELECT DISTINCT departement, commune AS nom_commune,
           denomination_principale || coalesce(' ' || nullif(patronyme, ''), '') AS matched_name
    FROM effectifs_ecole
), pairs AS (
    SELECT *, upper(nom_etablissement) AS a, upper(matched_name) AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '(?s).')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN generate_series(1, length(letters))], '') AS bytes
    FROM names
    JOIN candidates USING (departement, nom_commune)
    WHERE abs(length(nom_etablissement) - length(matched_name)) <= 2
), nearest AS (
    SELECT *, levenshtein(translate(a, letters, bytes), translate(b, letters, bytes))::INTEGER AS name_distance
    FROM pairs
    WHERE name_distance <= 2
    QUALIFY row_number() OVER (
        PARTITION BY departement, nom_commune, nom_etablissement ORDER BY name_distance, matched_name
    ) = 1
)
SELECT names.*, matched_name, name_distance
FROM names
LEFT JOIN nearest USING (departement, nom_commune, nom_etablissement)
