SELECT file_name, count(*) AS row_count, count(*) FILTER (sending = 1) AS new_rows,
       count(*) FILTER (sending > 1) AS resent_rows, min(sending) > 1 AS is_resend
FROM (
    SELECT file_name, row_number() OVER (
        PARTITION BY niveau, rentree_scolaire, academie, code_du_departement, departement, uai, nom_etablissement,
                     code_insee, nom_commune, secteur, effectifs, ips
        ORDER BY received_at NULLS LAST, file_name, line_no
    ) AS sending
    FROM {csv_delivery_load}
    LEFT JOIN (SELECT file_name, min(received_at) AS received_at FROM delivery_receipts GROUP BY ALL) USING (file_name)
)
GROUP BY file_name
