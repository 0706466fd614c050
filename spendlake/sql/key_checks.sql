-- Key values held by more than one row, per table and rule.
WITH k AS (
  SELECT 'app_users' AS table_name, 'user_id' AS rule, CAST(user_id AS VARCHAR) AS k FROM app_users
  UNION ALL SELECT 'app_users', 'email', email FROM app_users
  UNION ALL SELECT 'app_users', 'email_folded',
    lower(regexp_replace(email, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) FROM app_users
  UNION ALL SELECT 'user_profiles', 'user_id', CAST(user_id AS VARCHAR) FROM user_profiles
  UNION ALL SELECT 'bank_links', 'item_id', item_id FROM bank_links
  UNION ALL SELECT 'bank_accounts', 'account_id', account_id FROM bank_accounts
  UNION ALL SELECT 'bank_txns', 'transaction_id', transaction_id FROM bank_txns
  UNION ALL SELECT 'sync_state', 'item_id', item_id FROM sync_state
  UNION ALL SELECT 'budgets', 'user_id_category',
    CASE WHEN user_id IS NOT NULL AND category IS NOT NULL THEN CAST(user_id AS VARCHAR) || chr(0) || category END FROM budgets
),
held AS (SELECT table_name, rule, k, count(*) AS n FROM k WHERE k IS NOT NULL GROUP BY 1, 2, 3),
rules AS (SELECT DISTINCT table_name, rule FROM k)
SELECT r.table_name, r.rule, count(h.k) FILTER (WHERE h.n > 1)::BIGINT AS violations
FROM rules r LEFT JOIN held h ON h.table_name = r.table_name AND h.rule = r.rule
GROUP BY 1, 2
