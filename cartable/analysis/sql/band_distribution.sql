SELECT academie, band AS categorie_ips,
       count(*) FILTER (own_band = band) AS row_count,
       sum(if(own_band = band, effectifs, 0))::BIGINT AS total_eleves,
       row_count / count(*) AS row_share,
       total_eleves / nullif(sum(effectifs), 0) AS pupil_share
FROM (
    SELECT academie, effectifs, categorie_ips AS own_band, unnest(['Faible', 'Moyen', 'Élevé']) AS band
    FROM {gold_enriched_schools}
)
GROUP BY academie, band
