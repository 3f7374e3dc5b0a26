WITH RECURSIVE stays AS (
    SELECT DISTINCT niveau, uai, code_insee FROM {dedup_school_years} WHERE code_insee <> ''
), links AS (
    SELECT DISTINCT a.code_insee, b.code_insee AS other FROM stays AS a JOIN stays AS b USING (niveau, uai)
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.code_insee, l.other FROM reachable AS r JOIN links AS l ON l.code_insee = r.other
), zones AS (
    SELECT code_insee, min(other) AS zone_code FROM reachable GROUP BY code_insee
), sizes AS (
    SELECT zone_code, count(DISTINCT code_insee) AS zone_communes, count(DISTINCT (niveau, uai)) AS zone_schools
    FROM zones
    JOIN stays USING (code_insee)
    GROUP BY zone_code
)
SELECT * FROM zones JOIN sizes USING (zone_code)
