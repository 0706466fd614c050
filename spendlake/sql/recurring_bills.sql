-- Runs of three and more calendar months with exactly one posted payment to a merchant.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (
  SELECT user_id, coalesce(nullif(merchant_name, ''), name) AS merchant, date, amount,
         count(*) OVER (PARTITION BY user_id, coalesce(nullif(merchant_name, ''), name), date_trunc('month', date)) AS in_month
  FROM owned WHERE amount > 0 AND NOT pending
), single AS (
  SELECT *, lag(date) OVER (PARTITION BY user_id, merchant ORDER BY date) AS before FROM spend WHERE in_month = 1
), marked AS (
  SELECT *, sum(CASE WHEN datediff('month', before, date) = 1 THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id, merchant ORDER BY date) AS run
  FROM single
)
SELECT user_id, merchant, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS months,
       min(amount) AS min_amount, max(amount) AS max_amount, arg_max(amount, date) AS last_amount,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend
FROM marked GROUP BY user_id, merchant, run HAVING count(*) >= 3
