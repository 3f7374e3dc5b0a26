SELECT * FROM {standardise_ips | matched}
