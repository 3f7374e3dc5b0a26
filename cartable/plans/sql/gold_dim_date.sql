SELECT DISTINCT rentree_scolaire FROM {silver_build}
