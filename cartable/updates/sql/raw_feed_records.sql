SELECT message_id, emitted_at, received_at, op,
       CASE topic WHEN 'ips_ecole' THEN 'ecole' WHEN 'ips_college' THEN 'college' END AS niveau,
       document IS NOT NULL AS is_valid,
       document ->> 'rentree_scolaire' AS rentree_scolaire,
       document ->> 'academie' AS academie,
       document ->> 'code_du_departement' AS code_departement,
       document ->> 'departement' AS departement,
       document ->> 'uai' AS uai,
       coalesce(document ->> 'nom_etablissement', document ->> 'nom_etablissment') AS nom_etablissement,
       document ->> 'code_insee' AS code_insee,
       document ->> 'nom_commune' AS nom_commune,
       document ->> 'secteur' AS secteur,
       document ->> 'effectifs' AS effectifs_raw,
       document ->> 'ips' AS ips_raw
FROM {feed_documents}
