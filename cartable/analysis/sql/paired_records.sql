SELECT s.*, e.* EXCLUDE (niveau, uai, annee, academie, departement, secteur)
FROM {dedup_school_years} AS s
JOIN {dedup_enrolment} AS e USING (niveau, uai, annee)
