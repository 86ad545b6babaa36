-- Customer accounts' person key text beside the integer it reads as.
SELECT customer_id, person_id, CASE WHEN regexp_full_match(person_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(person_id) AS BIGINT) END AS person_key FROM customer_accounts
