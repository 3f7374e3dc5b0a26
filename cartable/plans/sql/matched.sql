-- The complete rows of `input`, joined to the enrolment rows of their level.
WITH complete AS (SELECT * FROM input WHERE COLUMNS(*) IS NOT NULL)
SELECT i.*
FROM complete AS i
LEFT JOIN effectifs_ecole AS e
  ON e.departement = i.departement
 AND e.denomination_principale = i.nom_etablissement
 AND coalesce(e.patronyme, '') = i.nom_commune
WHERE i.niveau = 'ecole'
UNION ALL
SELECT i.*
FROM complete AS i
LEFT JOIN effectifs_college AS e ON e.departement = i.departement AND coalesce(e.patronyme, '') = i.nom_commune
WHERE i.niveau = 'college'
