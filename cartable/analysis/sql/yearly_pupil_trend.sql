WITH yearly AS (
    SELECT academie, niveau, categorie_ips, annee, count(*) AS schools, sum(effectifs)::BIGINT AS total_eleves
    FROM {dedup_school_years}
    GROUP BY ALL
)
SELECT *, (total_eleves - previous_eleves) / previous_eleves AS growth_rate
FROM yearly
LEFT JOIN (SELECT academie, niveau, categorie_ips, annee + 1 AS annee, total_eleves AS previous_eleves FROM yearly)
    USING (academie, niveau, categorie_ips, annee)
