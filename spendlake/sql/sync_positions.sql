-- The position each bank link's next sync resumes from.
SELECT l.item_id, CASE WHEN regexp_full_match(l.user_id, '-?[0-9]{1,19}') THEN TRY_CAST(l.user_id AS BIGINT) END AS user_id,
       nullif(s.transactions_cursor, '') AS cursor, nullif(s.transactions_cursor, '') IS NULL AS from_start, s.last_run_seq
FROM bank_links l LEFT JOIN sync_state s ON s.item_id = l.item_id
