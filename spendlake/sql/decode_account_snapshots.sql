-- One row per listed account of every distinct landed snapshot.
WITH s AS (SELECT DISTINCT ON (item, run_seq) * FROM account_snapshots),
e AS (
  SELECT json_extract_string(item, '$.item_id') AS item_id, run_seq,
         unnest(CAST(json(accounts) AS JSON[])) AS a
  FROM s WHERE accounts IS NOT NULL
)
SELECT item_id, run_seq, json_extract_string(a, '$.account_id') AS account_id, json_extract_string(a, '$.name') AS name,
       json_extract_string(a, '$.official_name') AS official_name, json_extract_string(a, '$.type') AS type,
       json_extract_string(a, '$.subtype') AS subtype, json_extract_string(a, '$.mask') AS mask,
       CAST(json_extract_string(a, '$.balances.current') AS DECIMAL(18,4)) AS current_balance,
       CAST(json_extract_string(a, '$.balances.available') AS DECIMAL(18,4)) AS available_balance,
       json_extract_string(a, '$.balances.iso_currency_code') AS iso_currency_code
FROM e
