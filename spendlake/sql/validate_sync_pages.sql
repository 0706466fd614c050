-- Per landed page key: copies, and the first rule the page breaks (NULL when accepted).
WITH flags AS (
  SELECT item_id, run_seq, page_seq,
         run_seq < 0 OR page_seq < 0 AS bad_pos,
         coalesce(list_bool_or(list_transform(CAST(json(coalesce(added, '[]')) AS JSON[]), lambda e:
           json_extract_string(e, '$.transaction_id') IS NULL OR json_extract_string(e, '$.transaction_id') = ''
           OR json_extract_string(e, '$.account_id') IS NULL OR json_extract_string(e, '$.name') IS NULL
           OR TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18,4)) IS NULL
           OR TRY_CAST(json_extract_string(e, '$.date') AS DATE) IS NULL
           OR TRY_CAST(json_extract_string(e, '$.pending') AS BOOLEAN) IS NULL)), false)
         OR coalesce(list_bool_or(list_transform(CAST(json(coalesce(modified, '[]')) AS JSON[]), lambda e:
           json_extract_string(e, '$.transaction_id') IS NULL OR json_extract_string(e, '$.transaction_id') = ''
           OR json_extract_string(e, '$.account_id') IS NULL OR json_extract_string(e, '$.name') IS NULL
           OR TRY_CAST(json_extract_string(e, '$.amount') AS DECIMAL(18,4)) IS NULL
           OR TRY_CAST(json_extract_string(e, '$.date') AS DATE) IS NULL
           OR TRY_CAST(json_extract_string(e, '$.pending') AS BOOLEAN) IS NULL)), false) AS bad_entry,
         error IS NOT NULL AND (coalesce(json_array_length(added), 0) + coalesce(json_array_length(modified), 0)
                                + coalesce(json_array_length(removed), 0)) > 0 AS err_changes,
         (error, added, modified, removed, next_cursor, has_more, landed_at) AS body
  FROM sync_pages
),
k AS (
  SELECT item_id, run_seq, page_seq, count(*)::BIGINT AS copies, bool_or(bad_pos) AS bad_pos,
         bool_or(bad_entry) AS bad_entry, bool_or(err_changes) AS err_changes,
         count(DISTINCT body) > 1 AS conflict
  FROM flags GROUP BY 1, 2, 3
),
r AS (
  SELECT k.*, CASE WHEN k.item_id NOT IN (SELECT item_id FROM bank_links) THEN 'unknown_link'
                   WHEN bad_pos THEN 'bad_position' WHEN bad_entry THEN 'bad_entry'
                   WHEN err_changes THEN 'error_with_changes' WHEN conflict THEN 'conflicting_copies' END AS reason
  FROM k
)
SELECT item_id, run_seq, page_seq, copies, reason IS NULL AS accepted, reason FROM r
