-- Monthly posted spend per user for three chosen merchant labels.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
m AS (SELECT user_id, coalesce(nullif(merchant_name, ''), name) AS merchant, strftime(date, '%Y-%m') AS month, amount FROM spend)
SELECT user_id, merchant, month, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend,
       count(*)::BIGINT AS transaction_count
FROM m WHERE merchant IN ('Blue Fern Coffee', 'Café Lumière', 'Larkspur Market')
GROUP BY 1, 2, 3
