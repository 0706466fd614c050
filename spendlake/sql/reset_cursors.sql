-- sync_state after clearing the position of every link owned by a user that appears in bank_links.
WITH owners AS (
  SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
  FROM bank_links
),
chosen AS (SELECT DISTINCT item_id FROM owners WHERE owner IN (SELECT owner FROM owners WHERE owner IS NOT NULL))
SELECT coalesce(s.item_id, c.item_id) AS item_id,
       CASE WHEN c.item_id IS NULL THEN s.transactions_cursor END AS transactions_cursor,
       CASE WHEN c.item_id IS NULL THEN s.last_run_seq END AS last_run_seq,
       c.item_id IS NOT NULL AS reset
FROM sync_state s FULL OUTER JOIN chosen c ON c.item_id = s.item_id
