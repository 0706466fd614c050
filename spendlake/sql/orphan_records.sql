-- Rows whose parent row is missing, per level of the ownership chain and side table.
WITH links AS (
  SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
  FROM bank_links
)
SELECT 'txn_without_account' AS check_name, count(*)::BIGINT AS row_count, min(transaction_id) AS first_key
FROM bank_txns t WHERE NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.account_id = t.account_id)
UNION ALL
SELECT 'txn_without_link', count(*)::BIGINT, min(t.transaction_id)
FROM bank_txns t JOIN bank_accounts a ON a.account_id = t.account_id
WHERE NOT EXISTS (SELECT 1 FROM bank_links l WHERE l.item_id = a.item_id)
UNION ALL
SELECT 'account_without_link', count(*)::BIGINT, min(account_id)
FROM bank_accounts a WHERE NOT EXISTS (SELECT 1 FROM bank_links l WHERE l.item_id = a.item_id)
UNION ALL
SELECT 'link_without_user', count(*)::BIGINT, min(item_id)
FROM links l WHERE l.owner IS NULL OR NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = l.owner)
UNION ALL
SELECT 'state_without_link', count(*)::BIGINT, min(item_id)
FROM sync_state s WHERE NOT EXISTS (SELECT 1 FROM bank_links l WHERE l.item_id = s.item_id)
UNION ALL
SELECT 'profile_without_user', count(*)::BIGINT, min(CAST(user_id AS VARCHAR))
FROM user_profiles p WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = p.user_id)
UNION ALL
SELECT 'budget_without_user', count(*)::BIGINT, min(CAST(user_id AS VARCHAR))
FROM budgets b WHERE NOT EXISTS (SELECT 1 FROM app_users u WHERE u.user_id = b.user_id)
