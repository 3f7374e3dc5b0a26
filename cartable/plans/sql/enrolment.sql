SELECT 'ecole' AS niveau, * RENAME (rentree_scolaire AS annee) FROM effectifs_ecole
UNION ALL BY NAME
SELECT 'college' AS niveau, * RENAME (rentree_scolaire AS annee) FROM effectifs_college
