-- Bronze customers: three keys, malformed person and missing territory -1, plus members.
SELECT customer_id,
       coalesce(CASE WHEN regexp_full_match(person_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(person_id) AS BIGINT) END, -1) AS person_id,
       CAST(coalesce(territory_id, -1) AS INTEGER) AS territory_id
FROM customer_accounts
UNION ALL SELECT -1, -1, -1
UNION ALL SELECT -2, -2, -2
