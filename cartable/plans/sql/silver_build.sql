SELECT * EXCLUDE (niveau) FROM {silver_with_level}
