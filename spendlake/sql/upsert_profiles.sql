-- Stored profiles after applying each known user's latest form.
WITH forms AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, form_id DESC) AS rn
    FROM profile_forms WHERE user_id IN (SELECT user_id FROM app_users)
  ) WHERE rn = 1
),
s AS (
  SELECT form_id, user_id, submitted_at, preferred_currency,
         regexp_replace(first_name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS fn, regexp_replace(last_name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ln,
         regexp_replace(monthly_income, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS mi, regexp_replace(savings_goal_amount, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS sg,
         regexp_replace(savings_goal_date, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS sd, regexp_replace(debt_payoff_goal, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS dp
  FROM forms
),
c AS (
  SELECT form_id, user_id, submitted_at, nullif(fn, '') AS first_name, nullif(ln, '') AS last_name,
         CASE WHEN regexp_full_match(mi, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(mi AS DECIMAL(18,4)) END AS monthly_income,
         CASE WHEN regexp_full_match(sg, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(sg AS DECIMAL(18,4)) END AS savings_goal_amount,
         CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sd AS DATE) END AS savings_goal_date,
         CASE WHEN regexp_full_match(dp, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(dp AS DECIMAL(18,4)) END AS debt_payoff_goal,
         CASE WHEN preferred_currency = '' THEN 'USD' ELSE preferred_currency END AS preferred_currency,
         mi, sg, sd, dp
  FROM s
)
SELECT p.user_id, p.first_name, p.last_name, p.monthly_income, p.savings_goal_amount, p.savings_goal_date,
       p.debt_payoff_goal, p.preferred_currency, p.profile_photo_url, p.updated_at
FROM user_profiles p WHERE p.user_id NOT IN (SELECT user_id FROM c)
UNION ALL
SELECT c.user_id, c.first_name, c.last_name, c.monthly_income, c.savings_goal_amount, c.savings_goal_date,
       c.debt_payoff_goal, c.preferred_currency, p.profile_photo_url, c.submitted_at
FROM c LEFT JOIN user_profiles p ON p.user_id = c.user_id
