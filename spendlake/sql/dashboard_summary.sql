-- Per user dashboard header.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
),
tx AS (
  SELECT user_id, count(*) AS n,
         sum(CASE WHEN amount > 0 AND NOT pending THEN amount END) AS posted,
         sum(CASE WHEN amount > 0 AND pending THEN amount END) AS pend,
         max(date) AS latest
  FROM owned GROUP BY 1
),
acc AS (
  SELECT CASE WHEN regexp_full_match(l.user_id, '-?[0-9]{1,19}') THEN TRY_CAST(l.user_id AS BIGINT) END AS user_id,
         count(*) AS n
  FROM bank_accounts a JOIN bank_links l ON l.item_id = a.item_id GROUP BY 1
)
SELECT u.user_id, coalesce(acc.n, 0)::BIGINT AS account_count, coalesce(tx.n, 0)::BIGINT AS transaction_count,
       CAST(round(coalesce(tx.posted, 0), 2) AS DECIMAL(38,2)) AS total_posted_spend,
       CAST(round(coalesce(tx.pend, 0), 2) AS DECIMAL(38,2)) AS total_pending_spend,
       tx.latest AS latest_transaction_date
FROM app_users u LEFT JOIN acc ON acc.user_id = u.user_id LEFT JOIN tx ON tx.user_id = u.user_id
