-- Answers between the first pair of tags of each name.
WITH answers AS (
  SELECT business_entity_id AS person_id,
         regexp_extract(demographics, '(?s)<total_purchase>(.*?)</total_purchase>', 1) AS t,
         CASE WHEN regexp_matches(demographics, '(?s)<income>.*</income>') THEN regexp_extract(demographics, '(?s)<income>(.*?)</income>', 1) END AS income,
         regexp_extract(demographics, '(?s)<children>(.*?)</children>', 1) AS c,
         CASE WHEN regexp_matches(demographics, '(?s)<commute>.*</commute>') THEN regexp_extract(demographics, '(?s)<commute>(.*?)</commute>', 1) END AS commute,
         CASE WHEN regexp_matches(demographics, '(?s)<remarks>.*</remarks>') THEN regexp_extract(demographics, '(?s)<remarks>(.*?)</remarks>', 1) END AS remarks
  FROM persons
  WHERE demographics IS NOT NULL
)
SELECT person_id, CASE WHEN regexp_full_match(t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(t) AS BIGINT) END AS total_purchase, income,
       CASE WHEN regexp_full_match(c, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(c) AS INTEGER) END AS children, commute, remarks
FROM answers
