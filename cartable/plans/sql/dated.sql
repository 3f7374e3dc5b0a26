-- The rows of `input` that name a school and a year, with that year as `annee`.
SELECT *, TRY_CAST(left(rentree_scolaire, 4) AS INTEGER) AS annee
FROM input
WHERE uai <> '' AND regexp_matches(rentree_scolaire, '^[0-9]{4}')
