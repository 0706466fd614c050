-- Every owned transaction with the stored columns.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
)
SELECT user_id, transaction_id, account_id, name, merchant_name, amount, date, pending, iso_currency_code,
       unofficial_currency_code, seq
FROM owned
