-- Histogram of posted outflows per user in buckets of 10.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
b AS (SELECT user_id, CAST(floor(amount / 10) * 10 AS BIGINT) AS bucket_start, amount FROM spend)
SELECT user_id, bucket_start, bucket_start + 10 AS bucket_end,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend, count(*)::BIGINT AS transaction_count,
       '$' || bucket_start || '-$' || (bucket_start + 9) AS bucket_label
FROM b GROUP BY 1, 2
