-- Links whose last successful landing is more than 7 days before 2026-07-01 00:00 UTC, or that never succeeded.
WITH p AS (SELECT DISTINCT ON (item_id, run_seq, page_seq) * FROM sync_pages),
r AS (
  SELECT item_id, run_seq, count(*) AS pages, min(page_seq) AS first_page, max(page_seq) AS last_page,
         arg_max(coalesce(has_more, false), page_seq) AS last_more, bool_or(error IS NOT NULL) AS failed
  FROM p GROUP BY 1, 2
),
complete AS (
  SELECT item_id, run_seq FROM r
  WHERE NOT failed AND first_page = 0 AND pages = last_page + 1 AND NOT last_more
),
s AS (
  SELECT DISTINCT ON (item, run_seq) json_extract_string(item, '$.item_id') AS item_id, run_seq, error, fetched_at
  FROM account_snapshots
),
ok AS (
  SELECT p.item_id, p.landed_at AS ts FROM p JOIN complete c ON c.item_id = p.item_id AND c.run_seq = p.run_seq
  UNION ALL
  SELECT item_id, fetched_at FROM s WHERE error IS NULL
),
last_ok AS (SELECT item_id, max(ts) AS last_ok_at FROM ok GROUP BY 1),
bad AS (
  SELECT item_id, error, landed_at AS ts, run_seq, 1 AS src FROM p WHERE error IS NOT NULL
  UNION ALL
  SELECT item_id, error, fetched_at, run_seq, 0 FROM s WHERE error IS NOT NULL
),
last_bad AS (
  SELECT item_id, error AS last_error FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, run_seq DESC, src DESC) AS rn FROM bad
  ) WHERE rn = 1
)
SELECT l.item_id, CASE WHEN regexp_full_match(l.user_id, '-?[0-9]{1,19}') THEN TRY_CAST(l.user_id AS BIGINT) END AS user_id,
       o.last_ok_at, b.last_error
FROM bank_links l LEFT JOIN last_ok o ON o.item_id = l.item_id LEFT JOIN last_bad b ON b.item_id = l.item_id
WHERE o.last_ok_at IS NULL OR o.last_ok_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 7 DAY
