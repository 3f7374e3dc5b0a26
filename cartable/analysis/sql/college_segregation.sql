WITH colleges AS (
    SELECT *
    FROM {colleges_with_spread | typed | dated}
    WHERE COLUMNS(* EXCLUDE (ips_spread)) IS NOT NULL AND effectifs > 0
    QUALIFY row_number() OVER (
        PARTITION BY uai, annee
        ORDER BY effectifs DESC, ips_indice DESC, academie DESC, code_du_departement DESC, departement DESC,
                 nom_etablissment DESC, code_insee DESC, nom_commune DESC, secteur DESC, ips_spread DESC
    ) = 1
), centred AS (
    SELECT *, ips_indice - sum(ips_indice * effectifs) OVER peers / sum(effectifs) OVER peers AS deviation
    FROM colleges
    WHERE ips_spread >= 0
    WINDOW peers AS (PARTITION BY departement, annee)
)
SELECT departement, annee, count(*) AS colleges, sum(effectifs)::BIGINT AS total_eleves,
       if(min(ips_indice) = max(ips_indice), 0, weighted_avg(deviation ** 2, effectifs)) AS between_variance,
       weighted_avg(ips_spread ** 2, effectifs) AS within_variance,
       between_variance / nullif(between_variance + within_variance, 0) AS segregation_index
FROM centred
GROUP BY departement, annee
