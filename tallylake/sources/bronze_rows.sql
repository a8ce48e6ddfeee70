-- All rows of the six bronze tables.
SELECT 'transactions_bronze' AS table_name, * FROM transactions_bronze
UNION ALL BY NAME SELECT 'general_ledger_bronze' AS table_name, * FROM general_ledger_bronze
UNION ALL BY NAME SELECT 'ar_bronze' AS table_name, * FROM ar_bronze
UNION ALL BY NAME SELECT 'ap_bronze' AS table_name, * FROM ap_bronze
UNION ALL BY NAME SELECT 'master_bronze' AS table_name, * FROM master_bronze
UNION ALL BY NAME SELECT 'feed_bronze' AS table_name, * FROM feed_bronze
