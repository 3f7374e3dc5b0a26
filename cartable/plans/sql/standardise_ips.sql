SELECT * EXCLUDE (effectifs_raw, ips_raw) FROM {raw_index | typed}
