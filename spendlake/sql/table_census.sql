-- Row counts of the users, transactions and bank links tables.
SELECT 'app_users' AS table_name, count(*)::BIGINT AS row_count FROM app_users
UNION ALL SELECT 'bank_txns', count(*)::BIGINT FROM bank_txns
UNION ALL SELECT 'bank_links', count(*)::BIGINT FROM bank_links
