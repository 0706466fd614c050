-- One row per change entry of every distinct landed page, with its list and 0-based position.
WITH p AS (SELECT DISTINCT ON (item_id, run_seq, page_seq) * FROM sync_pages),
lists AS (
  SELECT item_id, run_seq, page_seq, 'added' AS op, CAST(json(added) AS JSON[]) AS l FROM p WHERE added IS NOT NULL
  UNION ALL
  SELECT item_id, run_seq, page_seq, 'modified', CAST(json(modified) AS JSON[]) FROM p WHERE modified IS NOT NULL
  UNION ALL
  SELECT item_id, run_seq, page_seq, 'removed', CAST(json(removed) AS JSON[]) FROM p WHERE removed IS NOT NULL
),
e AS (
  SELECT item_id, run_seq, page_seq, op, unnest(l) AS e, unnest(range(len(l))) AS pos
  FROM lists WHERE len(l) > 0
)
SELECT item_id, run_seq, page_seq, op, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.transaction_id') AS transaction_id,
       json_extract_string(e, '$.account_id') AS account_id,
       CASE WHEN op <> 'removed' THEN json_extract_string(e, '$.name') END AS name,
       CASE WHEN op <> 'removed' THEN json_extract_string(e, '$.merchant_name') END AS merchant_name,
       CASE WHEN op <> 'removed' THEN CAST(json_extract_string(e, '$.amount') AS DECIMAL(18,4)) END AS amount,
       CASE WHEN op <> 'removed' THEN CAST(json_extract_string(e, '$.date') AS DATE) END AS date,
       CASE WHEN op <> 'removed' THEN CAST(json_extract_string(e, '$.pending') AS BOOLEAN) END AS pending,
       CASE WHEN op <> 'removed' THEN json_extract_string(e, '$.iso_currency_code') END AS iso_currency_code,
       CASE WHEN op <> 'removed' THEN json_extract_string(e, '$.unofficial_currency_code') END AS unofficial_currency_code
FROM e
