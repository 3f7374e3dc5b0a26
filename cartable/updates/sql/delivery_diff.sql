WITH n AS (SELECT * FROM {delivered_index | dated | one_per_school_year | banded}),
     o AS (SELECT * FROM {dedup_school_years} SEMI JOIN n USING (niveau, annee))
SELECT niveau, uai, annee,
       CASE WHEN o.effectifs IS NULL THEN 'added' WHEN n.effectifs IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       nullif(concat_ws(',',
           CASE WHEN o.academie <> n.academie THEN 'academie' END,
           CASE WHEN o.categorie_ips <> n.categorie_ips THEN 'categorie_ips' END,
           CASE WHEN o.code_departement <> n.code_departement THEN 'code_departement' END,
           CASE WHEN o.code_insee <> n.code_insee THEN 'code_insee' END,
           CASE WHEN o.departement <> n.departement THEN 'departement' END,
           CASE WHEN o.effectifs <> n.effectifs THEN 'effectifs' END,
           CASE WHEN o.ips_indice <> n.ips_indice THEN 'ips_indice' END,
           CASE WHEN o.nom_commune <> n.nom_commune THEN 'nom_commune' END,
           CASE WHEN o.nom_etablissement <> n.nom_etablissement THEN 'nom_etablissement' END,
           CASE WHEN o.secteur <> n.secteur THEN 'secteur' END
       ), '') AS changed_columns,
       o.effectifs AS old_effectifs, n.effectifs AS new_effectifs, o.ips_indice AS old_ips, n.ips_indice AS new_ips
FROM o FULL JOIN n USING (niveau, uai, annee)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL
