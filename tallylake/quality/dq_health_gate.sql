-- uses: silver_batch_run
WITH sources (table_name, source) AS (
  VALUES ('silver_transactions', 'transactions'), ('silver_general_ledger', 'general_ledger'),
         ('silver_receivables', 'accounts_receivable'), ('silver_payables', 'accounts_payable')
), counts AS (
  SELECT source, sum(silver_rows)::BIGINT AS good, sum(unreadable + rejected)::BIGINT AS bad
  FROM silver_batch_run JOIN sources USING (table_name)
  GROUP BY ROLLUP (source)
)
SELECT coalesce(source, 'TOTAL') AS table_name, good AS silver_rows, bad AS quarantine_rows,
       coalesce(100 * bad / nullif(good + bad, 0), 0) AS error_rate_pct,
       CASE WHEN source IS NULL THEN error_rate_pct <= 5 END AS passed
FROM counts
