-- Bronze persons: key, type and display name (each missing part one space), plus members.
SELECT business_entity_id AS person_id,
       person_type,
       coalesce(title, ' ') || coalesce(first_name || ' ', ' ')
         || coalesce(middle_name || ', ', ' ') || coalesce(last_name, ' ') AS full_name
FROM persons
UNION ALL SELECT -1, '', 'Persona No Informada'
UNION ALL SELECT -2, '', 'Persona No Encontrada'
