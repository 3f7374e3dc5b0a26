SELECT niveau, uai, annee, nombre_eleves, nombre_classes, eleves_maternelle, eleves_cp, eleves_ce1, eleves_ce2,
       eleves_cm1, eleves_cm2, eleves_6e, eleves_5e, eleves_4e, eleves_3e, eleves_ulis, education_prioritaire,
       secteur, academie, departement, commune
FROM {enrolment}
WHERE uai <> '' AND annee IS NOT NULL AND nombre_eleves > 0
QUALIFY row_number() OVER (
    PARTITION BY niveau, uai, annee
    ORDER BY nombre_eleves DESC, nombre_classes DESC, eleves_maternelle DESC, eleves_cp DESC, eleves_ce1 DESC,
             eleves_ce2 DESC, eleves_cm1 DESC, eleves_cm2 DESC, eleves_6e DESC, eleves_5e DESC, eleves_4e DESC,
             eleves_3e DESC, eleves_ulis DESC, education_prioritaire DESC, secteur DESC, academie DESC,
             departement DESC, commune DESC
) = 1
