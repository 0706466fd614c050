-- Every user's canonical email and whether another user shares it.
WITH n AS (
  SELECT user_id, email, lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS email_normalized
  FROM app_users
)
SELECT *, count(*) OVER (PARTITION BY email_normalized) > 1 AS shared FROM n
