-- Rows per store table, and rows with a NULL required field or an owner id that is not an integer.
SELECT 'app_users' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE user_id IS NULL OR email IS NULL OR created_at IS NULL)::BIGINT AS bad_rows FROM app_users
UNION ALL SELECT 'user_profiles', count(*)::BIGINT,
       count(*) FILTER (WHERE user_id IS NULL OR preferred_currency IS NULL OR updated_at IS NULL)::BIGINT FROM user_profiles
UNION ALL SELECT 'bank_links', count(*)::BIGINT,
       count(*) FILTER (WHERE item_id IS NULL OR seq IS NULL OR user_id IS NULL
                        OR NOT regexp_full_match(user_id, '-?[0-9]{1,19}') OR TRY_CAST(user_id AS BIGINT) IS NULL)::BIGINT
  FROM bank_links
UNION ALL SELECT 'bank_accounts', count(*)::BIGINT,
       count(*) FILTER (WHERE account_id IS NULL OR item_id IS NULL OR name IS NULL OR type IS NULL OR seq IS NULL)::BIGINT
  FROM bank_accounts
UNION ALL SELECT 'bank_txns', count(*)::BIGINT,
       count(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL OR name IS NULL OR amount IS NULL
                        OR date IS NULL OR pending IS NULL OR seq IS NULL)::BIGINT FROM bank_txns
UNION ALL SELECT 'sync_state', count(*)::BIGINT, count(*) FILTER (WHERE item_id IS NULL)::BIGINT FROM sync_state
UNION ALL SELECT 'budgets', count(*)::BIGINT,
       count(*) FILTER (WHERE user_id IS NULL OR category IS NULL OR merchants IS NULL OR target IS NULL)::BIGINT FROM budgets
