SELECT DISTINCT nom_etablissement, academie, departement, secteur FROM {silver_build}
