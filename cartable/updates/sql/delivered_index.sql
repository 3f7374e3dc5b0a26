SELECT * EXCLUDE (effectifs_raw, ips_raw) FROM {raw_delivered_index | typed}
