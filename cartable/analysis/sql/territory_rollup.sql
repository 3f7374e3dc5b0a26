WITH placed AS (
    SELECT annee, niveau, effectifs, ips_indice, coalesce(d.region_academique, 'INCONNU') AS r,
           coalesce(d.academie, 'INCONNU') AS a, coalesce(d.departement, 'INCONNU') AS d
    FROM {dedup_school_years}
    LEFT JOIN departements AS d USING (code_departement)
)
SELECT annee, niveau,
       CASE grouping(r, a, d) WHEN 7 THEN 'national' WHEN 3 THEN 'region' WHEN 1 THEN 'academie' ELSE 'departement' END
           AS zone_level,
       coalesce(r, 'TOTAL') AS region_academique, coalesce(a, 'TOTAL') AS academie, coalesce(d, 'TOTAL') AS departement,
       count(*) AS schools, sum(effectifs)::BIGINT AS total_eleves, weighted_avg(ips_indice, effectifs) AS ips_pondere
FROM placed
GROUP BY annee, niveau, ROLLUP (r, a, d)
