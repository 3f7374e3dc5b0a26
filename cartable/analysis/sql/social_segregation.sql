WITH centred AS (
    SELECT *,
           sum(ips_indice * effectifs) OVER zone / sum(effectifs) OVER zone AS zone_mean,
           sum(ips_indice * effectifs) OVER commune / sum(effectifs) OVER commune AS commune_mean
    FROM {dedup_school_years}
    WINDOW zone AS (PARTITION BY departement, niveau, annee),
           commune AS (PARTITION BY departement, niveau, annee, code_insee)
)
SELECT departement, niveau, annee, count(*) AS schools, count(DISTINCT code_insee) AS communes,
       weighted_avg(ips_indice, effectifs) AS ips_pondere,
       weighted_avg((ips_indice - zone_mean) ** 2, effectifs) AS total_variance,
       weighted_avg((commune_mean - zone_mean) ** 2, effectifs) AS between_variance,
       weighted_avg((ips_indice - commune_mean) ** 2, effectifs) AS within_variance
FROM centred
GROUP BY departement, niveau, annee
