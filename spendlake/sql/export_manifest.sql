-- Per user and dataset of the export run at 2026-07-01 13:00 UTC under 'exports/'.
WITH links AS (
  SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
  FROM bank_links
),
acc AS (SELECT l.owner AS user_id, a.account_id FROM bank_accounts a JOIN links l ON l.item_id = a.item_id),
tx AS (SELECT a.user_id, count(*) AS n FROM bank_txns t JOIN acc a ON a.account_id = t.account_id GROUP BY 1),
ac AS (SELECT user_id, count(*) AS n FROM acc GROUP BY 1),
both_sets AS (
  SELECT u.user_id, 'transactions' AS dataset, coalesce(tx.n, 0)::BIGINT AS n FROM app_users u LEFT JOIN tx ON tx.user_id = u.user_id
  UNION ALL
  SELECT u.user_id, 'accounts', coalesce(ac.n, 0)::BIGINT FROM app_users u LEFT JOIN ac ON ac.user_id = u.user_id
)
SELECT user_id, dataset, CASE WHEN n > 0 THEN 'ok' ELSE 'no_data' END AS status,
       CASE WHEN n > 0 THEN 'exports/' || dataset || '_20260701T130000Z/user_id=' || user_id END AS location,
       n AS rows_uploaded
FROM both_sets
