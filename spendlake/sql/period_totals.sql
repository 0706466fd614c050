-- Per user posted spend summed from rounded daily totals.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
d AS (SELECT user_id, date, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend, count(*)::BIGINT AS n
      FROM spend GROUP BY 1, 2)
SELECT user_id, CAST(sum(total_spend) AS DECIMAL(38,2)) AS total_spend, sum(n)::BIGINT AS transaction_count,
       count(*)::BIGINT AS days
FROM d GROUP BY 1
