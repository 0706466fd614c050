-- Stretches of at least 14 days without transactions inside each link's history.
WITH d AS (
  SELECT DISTINCT a.item_id, t.date
  FROM bank_txns t JOIN bank_accounts a ON a.account_id = t.account_id
  WHERE a.item_id IN (SELECT item_id FROM bank_links)
),
n AS (SELECT item_id, date, lead(date) OVER (PARTITION BY item_id ORDER BY date) AS nxt FROM d)
SELECT item_id, CAST(date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', date, nxt) - 1 AS BIGINT) AS days
FROM n WHERE date_diff('day', date, nxt) - 1 >= 14
