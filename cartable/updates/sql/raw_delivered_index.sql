SELECT * EXCLUDE (file_name, line_no)
         RENAME (code_du_departement AS code_departement, effectifs AS effectifs_raw, ips AS ips_raw)
FROM {csv_delivery_load}
