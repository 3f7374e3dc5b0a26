-- Each delivered file with its header, and how often that header holds each required name.
SELECT file_name,
       coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
       count(*) FILTER (line_no <> 1) AS body_lines,
       ['Rentrée scolaire', 'Académie', 'Code du département', 'Département', 'UAI', 'Nom de l''établissement',
        'Code INSEE de la commune', 'Nom de la commune', 'Secteur', 'Effectifs', 'IPS'] AS required,
       [CASE WHEN name = 'Nom de l''établissment' THEN 'Nom de l''établissement' ELSE name END
        FOR name IN header] AS names,
       [len([name FOR name IN names IF name = wanted]) FOR wanted IN required] AS found,
       list_bool_and([times = 1 FOR times IN found]) AS accepted
FROM {split_lines}
GROUP BY file_name
