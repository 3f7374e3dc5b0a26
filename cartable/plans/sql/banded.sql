-- Adds the social band to `input`.
SELECT *, CASE WHEN ips_indice < 80 THEN 'Faible' WHEN ips_indice < 120 THEN 'Moyen' ELSE 'Élevé' END AS categorie_ips
FROM input
