-- Posted spend per budget category against its target.
WITH owned AS (
  SELECT l.owner AS user_id, t.*
  FROM bank_txns t
  JOIN bank_accounts a ON a.account_id = t.account_id
  JOIN (SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
        FROM bank_links) l ON l.item_id = a.item_id
), spend AS (SELECT * FROM owned WHERE amount > 0 AND NOT pending),
per AS (SELECT user_id, coalesce(nullif(merchant_name, ''), name) AS merchant, sum(amount) AS s, count(*) AS n FROM spend GROUP BY 1, 2),
cats AS (SELECT DISTINCT user_id, category, target, merchants FROM budgets),
labels AS (SELECT DISTINCT user_id, category, unnest(merchants) AS merchant FROM cats),
hit AS (
  SELECT l.user_id, l.category, sum(p.s) AS s, sum(p.n) AS n
  FROM labels l JOIN per p ON p.user_id = l.user_id AND p.merchant = l.merchant GROUP BY 1, 2
)
SELECT c.user_id, c.category, c.target, CAST(round(coalesce(h.s, 0), 2) AS DECIMAL(38,2)) AS spent,
       CAST(c.target - CAST(round(coalesce(h.s, 0), 2) AS DECIMAL(38,2)) AS DECIMAL(38,4)) AS remaining,
       CASE WHEN c.target <> 0 THEN CAST(round(coalesce(h.s, 0), 2) AS DOUBLE) / CAST(c.target AS DOUBLE) END AS progress,
       coalesce(h.n, 0)::BIGINT AS transaction_count
FROM cats c LEFT JOIN hit h ON h.user_id = c.user_id AND h.category = c.category
