-- Outcome of each sign-up request: created with a new id, or rejected as empty, existing or repeated.
WITH req AS (
  SELECT DISTINCT signup_id, requested_at,
         lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS email_normalized
  FROM signups
),
taken AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS e FROM app_users
),
flagged AS (
  SELECT r.*, (r.email_normalized IS NULL OR r.email_normalized = '') AS empty,
         r.email_normalized IN (SELECT e FROM taken) AS exists_
  FROM req r
),
firsts AS (
  SELECT email_normalized, arg_min(signup_id, (requested_at, signup_id)) AS first_id
  FROM flagged WHERE NOT empty AND NOT exists_ GROUP BY 1
),
reasons AS (
  SELECT f.signup_id, f.requested_at, f.email_normalized,
         CASE WHEN f.empty THEN 'empty' WHEN f.exists_ THEN 'exists'
              WHEN f.signup_id <> fi.first_id THEN 'repeat' END AS reason
  FROM flagged f LEFT JOIN firsts fi ON fi.email_normalized = f.email_normalized
),
ids AS (
  SELECT signup_id, (SELECT max(user_id) FROM app_users) + row_number() OVER (ORDER BY requested_at, signup_id) AS user_id
  FROM reasons WHERE reason IS NULL
)
SELECT r.signup_id, r.email_normalized, CASE WHEN r.reason IS NULL THEN 'created' ELSE 'rejected' END AS status,
       r.reason, CAST(i.user_id AS BIGINT) AS user_id
FROM reasons r LEFT JOIN ids i ON i.signup_id = r.signup_id
