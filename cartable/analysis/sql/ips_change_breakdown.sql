WITH schools AS (
    SELECT * FROM {dedup_school_years}
), years AS (
    SELECT academie, niveau, annee, weighted_avg(ips_indice, effectifs) AS ips FROM schools GROUP BY ALL
), continuing AS (
    SELECT academie, niveau, b.annee, count(*) AS continuing_schools,
           weighted_avg(a.ips_indice, a.effectifs) AS old_ips,
           weighted_avg(b.ips_indice - a.ips_indice, a.effectifs) AS index_effect,
           weighted_avg(b.ips_indice, b.effectifs) AS new_ips
    FROM schools AS a
    JOIN schools AS b USING (academie, niveau, uai)
    WHERE b.annee = a.annee + 1
    GROUP BY ALL
)
SELECT academie, niveau, c.annee, continuing_schools, a.ips AS ips_before, b.ips AS ips_after,
       old_ips - a.ips AS exit_effect, index_effect, new_ips - old_ips - index_effect AS shift_effect,
       b.ips - new_ips AS entry_effect
FROM continuing AS c
JOIN years AS a USING (academie, niveau)
JOIN years AS b USING (academie, niveau)
WHERE a.annee = c.annee - 1 AND b.annee = c.annee
