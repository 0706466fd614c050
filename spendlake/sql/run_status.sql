-- Status, page and entry counts of every landed run, and whether the merge applies it.
WITH p AS (SELECT DISTINCT ON (item_id, run_seq, page_seq) * FROM sync_pages),
r AS (
  SELECT item_id, run_seq, count(*) AS pages, min(page_seq) AS first_page, max(page_seq) AS last_page,
         arg_max(coalesce(has_more, false), page_seq) AS last_more,
         arg_max(error, page_seq) FILTER (WHERE error IS NOT NULL) AS error,
         sum(coalesce(json_array_length(added), 0)) AS added_entries,
         sum(coalesce(json_array_length(modified), 0)) AS modified_entries,
         sum(coalesce(json_array_length(removed), 0)) AS removed_entries
  FROM p GROUP BY 1, 2
),
s AS (
  SELECT r.*, CASE WHEN error IS NOT NULL THEN 'failed'
                   WHEN first_page = 0 AND pages = last_page + 1 AND NOT coalesce(last_more, false) THEN 'complete'
                   ELSE 'waiting' END AS status,
         st.last_run_seq
  FROM r LEFT JOIN sync_state st ON st.item_id = r.item_id
),
w AS (
  SELECT *, min(CASE WHEN (last_run_seq IS NULL OR run_seq > last_run_seq) AND status = 'waiting' THEN run_seq END)
              OVER (PARTITION BY item_id) AS first_wait
  FROM s
)
SELECT item_id, run_seq, status, pages::BIGINT AS pages, added_entries::BIGINT AS added_entries,
       modified_entries::BIGINT AS modified_entries, removed_entries::BIGINT AS removed_entries, error,
       status = 'complete' AND (last_run_seq IS NULL OR run_seq > last_run_seq)
         AND (first_wait IS NULL OR run_seq < first_wait) AS applied
FROM w
