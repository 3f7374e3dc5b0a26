SELECT DISTINCT code_insee, nom_commune, code_departement FROM {silver_build}
