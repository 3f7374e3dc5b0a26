WITH judged AS (
    SELECT *,
           annee IS NULL OR coalesce(uai, '') = '' AS no_key,
           count(*) OVER (PARTITION BY niveau, annee, uai) AS same_key,
           CASE niveau
               WHEN 'ecole' THEN [eleves_maternelle, eleves_cp, eleves_ce1, eleves_ce2, eleves_cm1, eleves_cm2, eleves_ulis]
               ELSE [eleves_6e, eleves_5e, eleves_4e, eleves_3e, eleves_ulis]
           END AS grades,
           grades || CASE niveau WHEN 'ecole' THEN [nombre_eleves, nombre_classes] ELSE [nombre_eleves] END AS counts
    FROM {enrolment}
)
SELECT niveau, annee, count(*) AS row_count,
       count(*) FILTER (no_key) AS missing_key,
       count(*) FILTER (NOT no_key AND same_key > 1) AS repeated_key,
       count(*) FILTER (list_count(counts) < len(counts)) AS missing_count,
       count(*) FILTER (list_min(counts) < 0) AS negative_count,
       count(*) FILTER (list_count(grades) = len(grades) AND list_sum(grades) <> nombre_eleves) AS total_mismatch,
       count(*) FILTER (nombre_eleves > 0 AND nombre_classes = 0) AS no_class
FROM judged
GROUP BY niveau, annee
