-- The rows of all eight dashboard reports in one shape.
SELECT 'dashboard_summary' AS report, user_id, CAST(1 AS INTEGER) AS position, CAST(latest_transaction_date AS VARCHAR) AS label, CAST(total_posted_spend AS DECIMAL(38,4)) AS amount, transaction_count AS transaction_count
FROM (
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
)
UNION ALL
SELECT 'spend_by_month' AS report, user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY month) AS INTEGER) AS position, month AS label, CAST(total_spend AS DECIMAL(38,4)) AS amount, transaction_count AS transaction_count
FROM (
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending)
SELECT user_id, strftime(date, '%Y-%m') AS month,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend, count(*)::BIGINT AS transaction_count
FROM spend GROUP BY 1, 2
)
UNION ALL
SELECT 'spend_by_day' AS report, user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS position, CAST(date AS VARCHAR) AS label, CAST(total_spend AS DECIMAL(38,4)) AS amount, transaction_count AS transaction_count
FROM (
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending)
SELECT user_id, date, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend, count(*)::BIGINT AS transaction_count
FROM spend GROUP BY 1, 2
)
UNION ALL
SELECT 'spend_by_merchant' AS report, user_id, CAST(rank AS INTEGER) AS position, merchant AS label, CAST(total_spend AS DECIMAL(38,4)) AS amount, transaction_count AS transaction_count
FROM (
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
per AS (
  SELECT user_id, coalesce(nullif(merchant_name, ''), name) AS merchant, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend,
         count(*)::BIGINT AS transaction_count
  FROM spend GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_spend DESC, transaction_count DESC, merchant) AS INTEGER) AS rank
FROM per
)
UNION ALL
SELECT 'top_merchants' AS report, user_id, CAST(rank AS INTEGER) AS position, merchant AS label, CAST(total_spend AS DECIMAL(38,4)) AS amount, transaction_count AS transaction_count
FROM (
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
per AS (
  SELECT user_id, coalesce(nullif(merchant_name, ''), name) AS merchant, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total_spend,
         count(*)::BIGINT AS transaction_count
  FROM spend GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_spend DESC, transaction_count DESC, merchant) AS INTEGER) AS rank
  FROM per
)
SELECT user_id, rank, merchant, total_spend, transaction_count FROM ranked WHERE rank <= 10
)
UNION ALL
SELECT 'spend_by_amount_bucket' AS report, user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY bucket_start) AS INTEGER) AS position, bucket_label AS label, CAST(total_spend AS DECIMAL(38,4)) AS amount, transaction_count AS transaction_count
FROM (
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
)
UNION ALL
SELECT 'recent_transactions' AS report, user_id, CAST(rank AS INTEGER) AS position, transaction_id AS label, CAST(amount AS DECIMAL(38,4)) AS amount, NULL::BIGINT AS transaction_count
FROM (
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
)
UNION ALL
SELECT 'account_balances' AS report, user_id, CAST(rank AS INTEGER) AS position, account_id AS label, CAST(current_balance AS DECIMAL(38,4)) AS amount, NULL::BIGINT AS transaction_count
FROM (
WITH acc AS (
  SELECT CASE WHEN regexp_full_match(l.user_id, '-?[0-9]{1,19}') THEN TRY_CAST(l.user_id AS BIGINT) END AS user_id, a.*
  FROM bank_accounts a JOIN bank_links l ON l.item_id = a.item_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY type ASC NULLS LAST, subtype ASC NULLS LAST, name ASC NULLS LAST, account_id) AS INTEGER) AS rank,
       account_id, name, official_name, type, subtype, mask, current_balance, available_balance, iso_currency_code
FROM acc
)
