-- Every owned account with balances, in type, subtype, name order.
WITH acc AS (
  SELECT CASE WHEN regexp_full_match(l.user_id, '-?[0-9]{1,19}') THEN TRY_CAST(l.user_id AS BIGINT) END AS user_id, a.*
  FROM bank_accounts a JOIN bank_links l ON l.item_id = a.item_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY type ASC NULLS LAST, subtype ASC NULLS LAST, name ASC NULLS LAST, account_id) AS INTEGER) AS rank,
       account_id, name, official_name, type, subtype, mask, current_balance, available_balance, iso_currency_code
FROM acc
