-- The hundred merchant labels with the most posted spend over all users.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
per AS (
  SELECT coalesce(nullif(merchant_name, ''), name) AS merchant, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend,
         count(*)::BIGINT AS transaction_count, count(DISTINCT user_id)::BIGINT AS users
  FROM spend GROUP BY 1
),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, transaction_count DESC, merchant) AS INTEGER) AS rank, * FROM per)
SELECT * FROM r WHERE rank <= 100
