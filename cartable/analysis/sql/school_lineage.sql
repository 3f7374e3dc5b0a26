WITH RECURSIVE rows AS (
    SELECT *, annee = min(annee) OVER school AS is_first, annee = max(annee) OVER school AS is_last
    FROM {dedup_school_years}
    WINDOW school AS (PARTITION BY niveau, uai)
), successions AS (
    SELECT a.niveau, a.uai AS predecessor, b.uai
    FROM rows AS a
    JOIN rows AS b USING (niveau, code_insee, nom_etablissement)
    WHERE a.is_last AND b.is_first AND b.annee = a.annee + 1
    QUALIFY count(*) OVER (PARTITION BY a.niveau, a.uai) = 1 AND count(*) OVER (PARTITION BY a.niveau, b.uai) = 1
), lineage AS (
    SELECT niveau, uai, uai AS origin_uai, 0 AS hops, annee AS origin_annee
    FROM rows
    ANTI JOIN successions USING (niveau, uai)
    WHERE is_first
    UNION ALL
    SELECT s.niveau, s.uai, origin_uai, hops + 1, origin_annee
    FROM lineage AS l
    JOIN successions AS s ON s.niveau = l.niveau AND s.predecessor = l.uai
)
SELECT * FROM lineage
