-- The ledger after applying every link's complete runs above its saved position.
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
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_seq DESC, page_seq DESC, phase DESC, pos DESC, item_id DESC) AS rn
    FROM usable
  ) WHERE rn = 1
),
inserted AS (
  SELECT transaction_id FROM last WHERE op <> 'removed'
    AND transaction_id NOT IN (SELECT transaction_id FROM bank_txns)
),
first_arrival AS (
  SELECT transaction_id, min((item_id, run_seq, page_seq, phase, pos)) AS k
  FROM entries WHERE op <> 'removed' AND transaction_id IN (SELECT transaction_id FROM inserted) GROUP BY 1
),
new_seq AS (
  SELECT transaction_id,
         (SELECT coalesce(max(seq), 0) FROM bank_txns) + row_number() OVER (ORDER BY k, transaction_id) AS seq
  FROM first_arrival
)
SELECT t.* FROM bank_txns t WHERE t.transaction_id NOT IN (SELECT transaction_id FROM last)
UNION ALL
SELECT l.transaction_id, l.account_id, l.name, l.merchant_name, l.amount, l.date, l.pending, l.iso_currency_code,
       l.unofficial_currency_code, CAST(coalesce(t.seq, n.seq) AS BIGINT) AS seq
FROM last l LEFT JOIN bank_txns t ON t.transaction_id = l.transaction_id
LEFT JOIN new_seq n ON n.transaction_id = l.transaction_id
WHERE l.op <> 'removed'
