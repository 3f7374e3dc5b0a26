SELECT academie, niveau, count(*) AS source_rows, sum(effectifs)::BIGINT AS source_pupils,
       avg(ips_indice) AS source_ips, sum(n)::BIGINT AS silver_rows, sum(effectifs * n)::BIGINT AS silver_pupils,
       sum(ips_indice * n) / sum(n) AS silver_ips, count(*) FILTER (n > 1) AS multiplied_rows,
       max(n) AS max_multiplicity
FROM (SELECT *, count(*) AS n FROM {numbered_index | matched} GROUP BY ALL)
GROUP BY academie, niveau
