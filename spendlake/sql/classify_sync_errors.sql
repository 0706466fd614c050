-- Failed sync runs and account fetches, and whether they need the user to sign in again.
WITH links AS (
  SELECT DISTINCT ON (item_id) item_id,
         CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
  FROM bank_links
),
p AS (SELECT DISTINCT ON (item_id, run_seq, page_seq) * FROM sync_pages WHERE error IS NOT NULL),
f AS (
  SELECT 'sync' AS source, item_id, run_seq, arg_max(error, page_seq) AS error FROM p GROUP BY 2, 3
  UNION ALL
  SELECT 'accounts', json_extract_string(item, '$.item_id'), run_seq, min(error)
  FROM account_snapshots WHERE error IS NOT NULL GROUP BY 2, 3
)
SELECT f.source, f.item_id, f.run_seq, f.error, contains(f.error, 'ITEM_LOGIN_REQUIRED') AS needs_reauth, l.owner AS user_id
FROM f LEFT JOIN links l ON l.item_id = f.item_id
