-- Every owned account with the stored columns.
SELECT CASE WHEN regexp_full_match(l.user_id, '-?[0-9]{1,19}') THEN TRY_CAST(l.user_id AS BIGINT) END AS user_id,
       a.account_id, a.item_id, a.name, a.official_name, a.type, a.subtype, a.mask, a.current_balance,
       a.available_balance, a.iso_currency_code, a.seq
FROM bank_accounts a JOIN bank_links l ON l.item_id = a.item_id
