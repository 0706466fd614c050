-- Rows per day in the audited week, plus a total row with date NULL.
WITH r AS (SELECT date FROM bank_txns WHERE date BETWEEN DATE '2026-04-26' AND DATE '2026-05-02')
SELECT date, count(*)::BIGINT AS row_count FROM r GROUP BY date
UNION ALL
SELECT NULL, count(*)::BIGINT FROM r
