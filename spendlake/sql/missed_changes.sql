-- Transactions whose last change in the consumed runs is not what the ledger holds.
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
applied AS (SELECT item_id, run_seq FROM s WHERE status = 'complete' AND run_seq <= last_run_seq),
lists AS (
  SELECT p.item_id, p.run_seq, p.page_seq, 'added' AS op, 0 AS phase, CAST(json(p.added) AS JSON[]) AS l
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq WHERE p.added IS NOT NULL
  UNION ALL
  SELECT p.item_id, p.run_seq, p.page_seq, 'modified', 1, CAST(json(p.modified) AS JSON[])
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq WHERE p.modified IS NOT NULL
  UNION ALL
  SELECT p.item_id, p.run_seq, p.page_seq, 'removed', 2, CAST(json(p.removed) AS JSON[])
  FROM p JOIN applied a ON a.item_id = p.item_id AND a.run_seq = p.run_seq WHERE p.removed IS NOT NULL
),
x AS (SELECT item_id, run_seq, page_seq, op, phase, unnest(l) AS e, unnest(range(len(l))) AS pos FROM lists WHERE len(l) > 0),
entries AS (
  SELECT item_id, run_seq, page_seq, op, phase, pos,
         json_extract_string(e, '$.transaction_id') AS transaction_id,
         json_extract_string(e, '$.account_id') AS account_id,
         json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.merchant_name') AS merchant_name,
         CAST(json_extract_string(e, '$.amount') AS DECIMAL(18,4)) AS amount,
         CAST(json_extract_string(e, '$.date') AS DATE) AS date,
         CAST(json_extract_string(e, '$.pending') AS BOOLEAN) AS pending,
         json_extract_string(e, '$.iso_currency_code') AS iso_currency_code,
         json_extract_string(e, '$.unofficial_currency_code') AS unofficial_currency_code
  FROM x
),
usable AS (SELECT * FROM entries WHERE transaction_id IS NOT NULL AND NOT (op = 'removed' AND transaction_id = '')),
last AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_seq DESC, page_seq DESC, phase DESC, pos DESC, item_id DESC) = 1
),
compared AS (
  SELECT l.transaction_id, l.item_id, l.run_seq,
         CASE WHEN l.op = 'removed' THEN CASE WHEN t.transaction_id IS NOT NULL THEN 'not_removed' END
              WHEN t.transaction_id IS NULL THEN 'missing'
              WHEN (l.account_id, l.name, l.merchant_name, l.amount, l.date, l.pending, l.iso_currency_code, l.unofficial_currency_code)
                   IS DISTINCT FROM
                   (t.account_id, t.name, t.merchant_name, t.amount, t.date, t.pending, t.iso_currency_code, t.unofficial_currency_code)
                   THEN 'different' END AS problem
  FROM last l LEFT JOIN bank_txns t ON t.transaction_id = l.transaction_id
)
SELECT transaction_id, problem, item_id, run_seq FROM compared WHERE problem IS NOT NULL
