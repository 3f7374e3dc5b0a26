SELECT * FROM {standardise_ips | dated | one_per_school_year | banded}
