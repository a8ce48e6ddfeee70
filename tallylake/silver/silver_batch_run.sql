-- uses: silver_transactions, silver_general_ledger, silver_receivables, silver_payables
-- uses: silver_customers, silver_vendors, silver_fx_rates, silver_budget_plan
WITH tables (table_name) AS (
  VALUES ('silver_transactions'), ('silver_general_ledger'), ('silver_receivables'),
         ('silver_payables'), ('silver_customers'), ('silver_vendors'), ('silver_fx_rates'),
         ('silver_budget_plan')
), received (table_name, shape, accepted, is_delete) AS (
  SELECT 'silver_transactions', shape, accepted, _is_deleted FROM checked_headers
  UNION ALL SELECT 'silver_general_ledger', shape, accepted, _is_deleted FROM checked_lines
  UNION ALL SELECT 'silver_receivables', shape, accepted, _is_deleted FROM checked_receivables
  UNION ALL SELECT 'silver_payables', shape, accepted, _is_deleted FROM checked_payables
  UNION ALL SELECT 'silver_customers', shape, accepted, _is_deleted FROM customers
  UNION ALL SELECT 'silver_vendors', shape, accepted, _is_deleted FROM vendors
  UNION ALL SELECT 'silver_fx_rates', shape, accepted, false FROM quotes
  UNION ALL SELECT 'silver_budget_plan', shape, accepted, false FROM budget_lines
), held (table_name, is_deleted) AS (
  SELECT 'silver_transactions', _is_deleted FROM silver_transactions
  UNION ALL SELECT 'silver_general_ledger', _is_deleted FROM silver_general_ledger
  UNION ALL SELECT 'silver_receivables', _is_deleted FROM silver_receivables
  UNION ALL SELECT 'silver_payables', _is_deleted FROM silver_payables
  UNION ALL SELECT 'silver_customers', _is_deleted FROM silver_customers
  UNION ALL SELECT 'silver_vendors', _is_deleted FROM silver_vendors
  UNION ALL SELECT 'silver_fx_rates', false FROM silver_fx_rates
  UNION ALL SELECT 'silver_budget_plan', false FROM silver_budget_plan
)
SELECT table_name,
       CASE WHEN count(shape) = 0 THEN 'SKIPPED' ELSE 'OK' END AS status,
       count(shape) AS messages,
       count(*) FILTER (shape = 'UNREADABLE') AS unreadable,
       count(*) FILTER (shape <> 'UNREADABLE' AND NOT accepted) AS rejected,
       count(*) FILTER (accepted AND is_delete) AS deletes,
       count(*) FILTER (accepted AND NOT is_delete) AS clean,
       count(is_deleted) AS silver_rows,
       count(*) FILTER (NOT is_deleted) AS live_rows
FROM (FROM tables UNION ALL BY NAME FROM received UNION ALL BY NAME FROM held)
GROUP BY table_name
