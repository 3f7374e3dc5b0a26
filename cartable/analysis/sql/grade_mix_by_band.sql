SELECT *, pupils / nullif(sum(pupils) OVER (PARTITION BY annee, niveau, categorie_ips), 0) AS pupil_share
FROM (
    SELECT annee, niveau, categorie_ips, replace(name, 'eleves_', '') AS grade, sum(n)::BIGINT AS pupils,
           count(*) FILTER (n > 0) AS schools
    FROM {paired_records} UNPIVOT (n FOR name IN (COLUMNS('^eleves_')))
    WHERE n >= 0
    GROUP BY ALL
)
