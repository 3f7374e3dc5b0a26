WITH grades AS (
    SELECT niveau, uai, annee, replace(name, 'eleves_', '') AS grade, n
    FROM {dedup_enrolment} UNPIVOT (n FOR name IN (COLUMNS('^eleves_')))
), moves (from_grade, to_grade) AS (
    VALUES ('cp', 'ce1'), ('ce1', 'ce2'), ('ce2', 'cm1'), ('cm1', 'cm2'), ('6e', '5e'), ('5e', '4e'), ('4e', '3e')
)
SELECT s.annee, s.categorie_ips, from_grade, to_grade, count(*) AS schools, sum(a.n)::BIGINT AS pupils_before,
       sum(b.n)::BIGINT AS pupils_after, sum(b.n) / sum(a.n) AS progression_rate
FROM {dedup_school_years} AS s
JOIN grades AS a USING (niveau, uai, annee)
JOIN moves ON from_grade = a.grade
JOIN grades AS b ON b.niveau = s.niveau AND b.uai = s.uai AND b.annee = s.annee + 1 AND b.grade = to_grade
WHERE a.n > 0 AND b.n >= 0
GROUP BY ALL
