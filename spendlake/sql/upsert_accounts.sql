-- Stored accounts refreshed from the newest error-free snapshot listing of each account.
WITH s AS (SELECT DISTINCT ON (item, run_seq) * FROM account_snapshots WHERE error IS NULL AND accounts IS NOT NULL),
l AS (
  SELECT json_extract_string(item, '$.item_id') AS item_id, run_seq, CAST(json(accounts) AS JSON[]) AS lst FROM s
),
x AS (SELECT item_id, run_seq, unnest(lst) AS a, unnest(range(len(lst))) AS pos FROM l WHERE len(lst) > 0),
listed AS (
  SELECT json_extract_string(a, '$.account_id') AS account_id, item_id, run_seq, pos,
         json_extract_string(a, '$.name') AS name, json_extract_string(a, '$.official_name') AS official_name,
         json_extract_string(a, '$.type') AS type, json_extract_string(a, '$.subtype') AS subtype,
         json_extract_string(a, '$.mask') AS mask,
         CAST(json_extract_string(a, '$.balances.current') AS DECIMAL(18,4)) AS current_balance,
         CAST(json_extract_string(a, '$.balances.available') AS DECIMAL(18,4)) AS available_balance,
         json_extract_string(a, '$.balances.iso_currency_code') AS iso_currency_code
  FROM x
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY run_seq DESC, item_id, pos) AS rn
    FROM listed WHERE account_id IS NOT NULL
  ) WHERE rn = 1
),
fresh AS (
  SELECT w.account_id, (SELECT coalesce(max(seq), 0) FROM bank_accounts) + row_number() OVER (ORDER BY w.account_id) AS seq
  FROM win w WHERE w.account_id NOT IN (SELECT account_id FROM bank_accounts)
)
SELECT a.* FROM bank_accounts a WHERE a.account_id NOT IN (SELECT account_id FROM win)
UNION ALL
SELECT w.account_id, w.item_id, w.name, w.official_name, w.type, w.subtype, w.mask, w.current_balance,
       w.available_balance, w.iso_currency_code, CAST(coalesce(a.seq, f.seq) AS BIGINT) AS seq
FROM win w LEFT JOIN bank_accounts a ON a.account_id = w.account_id LEFT JOIN fresh f ON f.account_id = w.account_id
