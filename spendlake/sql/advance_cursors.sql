-- sync_state after a sync: last cursor of the applied runs, highest run taken.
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
cur AS (
  SELECT p.item_id, arg_max(p.next_cursor, (p.run_seq, p.page_seq)) AS cursor
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq
  WHERE p.next_cursor IS NOT NULL GROUP BY 1
),
hi AS (SELECT item_id, max(run_seq) AS last FROM taken GROUP BY 1)
SELECT coalesce(st.item_id, hi.item_id) AS item_id,
       coalesce(cur.cursor, st.transactions_cursor) AS transactions_cursor,
       coalesce(hi.last, st.last_run_seq) AS last_run_seq
FROM sync_state st FULL OUTER JOIN hi ON hi.item_id = st.item_id
LEFT JOIN cur ON cur.item_id = coalesce(st.item_id, hi.item_id)
