-- Earliest date, latest date and row count of the whole transaction table.
SELECT min(date) AS earliest_date, max(date) AS latest_date, count(*)::BIGINT AS row_count FROM bank_txns
