-- Typed profile values from raw form text, with the fields whose text could not be read.
WITH forms AS (SELECT * FROM profile_forms),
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
SELECT form_id, user_id, first_name, last_name, monthly_income, savings_goal_amount, savings_goal_date,
       debt_payoff_goal, preferred_currency,
       nullif(concat_ws(',',
         CASE WHEN mi <> '' AND monthly_income IS NULL THEN 'monthly_income' END,
         CASE WHEN sg <> '' AND savings_goal_amount IS NULL THEN 'savings_goal_amount' END,
         CASE WHEN sd <> '' AND savings_goal_date IS NULL THEN 'savings_goal_date' END,
         CASE WHEN dp <> '' AND debt_payoff_goal IS NULL THEN 'debt_payoff_goal' END), '') AS rejected_fields
FROM c
