-- Each user's 25 latest transactions by date, then seq.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date DESC, seq DESC) AS INTEGER) AS rank FROM owned
)
SELECT user_id, rank, transaction_id, account_id, name, merchant_name, amount, date, pending,
       iso_currency_code, unofficial_currency_code
FROM ranked WHERE rank <= 25
