-- Ledger months a sync touches: stored months of touched ids and new months of added or modified entries.
WITH p AS (SELECT DISTINCT ON (item_id, run_seq, page_seq) * FROM sync_pages),
r AS (
  SELECT item_id, run_seq, count(*) AS pages, min(page_seq) AS first_page, max(page_seq) AS last_page,
         arg_max(coalesce(has_more, false), page_seq) AS last_more, bool_or(error IS NOT NULL) AS failed
  FROM p GROUP BY 1, 2
),
s AS (
  SELECT r.*, CASE WHEN failed THEN 'failed'
                   WHEN first_page = 0 AND pages = last_page + 1 AND NOT last_more THEN 'complete'
                   ELSE 'waiting' END AS status, st.last_run_seq
  FROM r LEFT JOIN sync_state st ON st.item_id = r.item_id
),
w AS (
  SELECT *, min(CASE WHEN (last_run_seq IS NULL OR run_seq > last_run_seq) AND status = 'waiting' THEN run_seq END)
              OVER (PARTITION BY item_id) AS first_wait
  FROM s
),
taken AS (
  SELECT * FROM w WHERE (last_run_seq IS NULL OR run_seq > last_run_seq) AND (first_wait IS NULL OR run_seq < first_wait)
),
applied AS (SELECT item_id, run_seq FROM taken WHERE status = 'complete'),
lists AS (
  SELECT p.item_id, 'added' AS op, CAST(json(p.added) AS JSON[]) AS l
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq WHERE p.added IS NOT NULL
  UNION ALL
  SELECT p.item_id, 'modified', CAST(json(p.modified) AS JSON[])
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq WHERE p.modified IS NOT NULL
  UNION ALL
  SELECT p.item_id, 'removed', CAST(json(p.removed) AS JSON[])
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq WHERE p.removed IS NOT NULL
),
e AS (SELECT op, unnest(l) AS e FROM lists WHERE len(l) > 0),
ids AS (
  SELECT op, json_extract_string(e, '$.transaction_id') AS tid, json_extract_string(e, '$.date') AS d FROM e
),
touched AS (
  SELECT t.transaction_id AS tid, strftime(t.date, '%Y-%m') AS month
  FROM bank_txns t WHERE t.transaction_id IN (SELECT tid FROM ids WHERE tid IS NOT NULL AND tid <> '')
  UNION
  SELECT tid, substr(d, 1, 7) FROM ids WHERE op <> 'removed' AND tid IS NOT NULL AND tid <> '' AND d IS NOT NULL
)
SELECT month, count(DISTINCT tid)::BIGINT AS changed_ids FROM touched GROUP BY month
