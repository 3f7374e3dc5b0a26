SELECT 'ips_ecole' AS table_name, * FROM {ips_ecole | first_five}
UNION ALL
SELECT 'ips_college', * FROM {ips_college | first_five}
UNION ALL
SELECT 'effectifs_ecole', * FROM {effectifs_ecole | first_five}
UNION ALL
SELECT 'effectifs_college', * FROM {effectifs_college | first_five}
