SELECT s.*, education_prioritaire,
       100 * (sum(effectifs) OVER (peers ORDER BY ips_indice DESC) - sum(effectifs) OVER ties / 2)
           / sum(effectifs) OVER peers AS poverty_index,
       greatest((80 - ips_indice) / 80, 0) AS poverty_gap
FROM {dedup_school_years} AS s
LEFT JOIN {dedup_enrolment} USING (niveau, uai, annee)
WINDOW peers AS (PARTITION BY niveau, annee), ties AS (PARTITION BY niveau, annee, ips_indice)
