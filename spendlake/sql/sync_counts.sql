-- Per user with a link: entries of the runs the sync applies.
WITH p AS (SELECT DISTINCT ON (item_id, run_seq, page_seq) * FROM sync_pages),
r AS (
  SELECT item_id, run_seq, count(*) AS pages, min(page_seq) AS first_page, max(page_seq) AS last_page,
         arg_max(coalesce(has_more, false), page_seq) AS last_more, bool_or(error IS NOT NULL) AS failed,
         sum(coalesce(json_array_length(added), 0)) AS a, sum(coalesce(json_array_length(modified), 0)) AS m,
         sum(coalesce(json_array_length(removed), 0)) AS d
  FROM p GROUP BY 1, 2
),
s AS (
  SELECT r.*, CASE WHEN failed THEN 'failed'
                   WHEN first_page = 0 AND pages = last_page + 1 AND NOT coalesce(last_more, false) THEN 'complete'
                   ELSE 'waiting' END AS status, st.last_run_seq
  FROM r LEFT JOIN sync_state st ON st.item_id = r.item_id
),
w AS (
  SELECT *, min(CASE WHEN (last_run_seq IS NULL OR run_seq > last_run_seq) AND status = 'waiting' THEN run_seq END)
              OVER (PARTITION BY item_id) AS first_wait
  FROM s
),
applied AS (
  SELECT * FROM w WHERE status = 'complete' AND (last_run_seq IS NULL OR run_seq > last_run_seq)
    AND (first_wait IS NULL OR run_seq < first_wait)
),
links AS (
  SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
  FROM bank_links
),
per AS (SELECT l.owner AS user_id, sum(a) AS a, sum(m) AS m, sum(d) AS d FROM applied x JOIN links l ON l.item_id = x.item_id GROUP BY 1)
SELECT u.user_id, coalesce(per.a, 0)::BIGINT AS added_count, coalesce(per.m, 0)::BIGINT AS modified_count,
       coalesce(per.d, 0)::BIGINT AS removed_count
FROM app_users u LEFT JOIN per ON per.user_id = u.user_id
WHERE u.user_id IN (SELECT owner FROM links)
