-- Rows per day since 2026-04-14, the twenty newest days with rows.
WITH d AS (SELECT date, count(*)::BIGINT AS row_count FROM bank_txns WHERE date >= DATE '2026-04-14' GROUP BY date),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 20
