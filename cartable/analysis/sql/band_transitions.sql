WITH later AS (SELECT niveau, uai, annee, categorie_ips, effectifs FROM {dedup_school_years}),
     earlier AS (SELECT * REPLACE (annee + 1 AS annee) FROM later),
     years AS (SELECT niveau, annee FROM later INTERSECT SELECT niveau, annee FROM earlier),
moves AS (
    SELECT niveau, annee, coalesce(earlier.categorie_ips, 'Absent') AS from_band,
           coalesce(later.categorie_ips, 'Absent') AS to_band, count(*) AS schools,
           sum(coalesce(earlier.effectifs, 0))::BIGINT AS pupils_before,
           sum(coalesce(later.effectifs, 0))::BIGINT AS pupils_after
    FROM earlier
    FULL JOIN later USING (niveau, uai, annee)
    GROUP BY ALL
)
SELECT *, schools / sum(schools) OVER (PARTITION BY niveau, annee, from_band) AS move_share
FROM moves
SEMI JOIN years USING (niveau, annee)
