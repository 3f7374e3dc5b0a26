WITH grades AS (
    SELECT *, coalesce(pupils < 0, true) AS unusable
    FROM {dedup_enrolment} UNPIVOT INCLUDE NULLS (pupils FOR grade IN (COLUMNS('^eleves_')))
    WHERE grade = 'eleves_ulis' OR (grade LIKE 'eleves__e') = (niveau = 'college')
), records AS (
    SELECT niveau, uai, annee, nombre_eleves, count(*) FILTER (unusable) AS gaps,
           max(grade) FILTER (unusable) AS gap_grade, max(pupils) FILTER (unusable) AS gap_pupils,
           coalesce(sum(pupils) FILTER (NOT unusable), 0)::BIGINT AS in_grades
    FROM grades
    GROUP BY ALL
)
SELECT niveau, uai, annee, 'tenfold_total' AS rule, 'nombre_eleves' AS column_name, nombre_eleves AS reported,
       in_grades AS proposed
FROM records
WHERE gaps = 0 AND nombre_eleves = 10 * in_grades
UNION ALL
SELECT niveau, uai, annee, 'missing_grade', gap_grade, gap_pupils, nombre_eleves - in_grades
FROM records
WHERE gaps = 1 AND nombre_eleves >= in_grades
