SELECT row_number() OVER () AS row_id, * FROM {standardise_ips}
