SELECT * EXCLUDE (effectifs, ips_indice) FROM {index_faults} WHERE null_columns <> ''
