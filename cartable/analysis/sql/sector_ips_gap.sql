SELECT departement, niveau, annee,
       sum(if(is_public, effectifs, 0))::BIGINT AS public_eleves,
       sum(if(is_private, effectifs, 0))::BIGINT AS private_eleves,
       sum(ips_indice * effectifs) FILTER (is_public) / public_eleves AS public_ips,
       sum(ips_indice * effectifs) FILTER (is_private) / private_eleves AS private_ips,
       private_ips - public_ips AS ips_gap,
       private_eleves / (public_eleves + private_eleves) AS private_share
FROM (SELECT *, secteur ILIKE 'public%' AS is_public, secteur ILIKE 'priv%' AS is_private FROM {dedup_school_years})
WHERE is_public OR is_private
GROUP BY departement, niveau, annee
