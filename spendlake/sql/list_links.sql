-- Every bank link with its owner id read as an integer.
SELECT CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS user_id,
       item_id, seq, linked_at
FROM bank_links
