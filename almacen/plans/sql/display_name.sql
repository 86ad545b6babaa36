-- Persons' name parts beside the display name built from them.
SELECT business_entity_id, title, first_name, middle_name, last_name,
       coalesce(title, ' ') || coalesce(first_name || ' ', ' ')
         || coalesce(middle_name || ', ', ' ') || coalesce(last_name, ' ') AS full_name
FROM persons
