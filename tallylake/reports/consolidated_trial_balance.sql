-- uses: posted_lines, silver_subsidiary_invoices
WITH entries (kind, account_id, posting_date, value) AS (
  SELECT 'ledger ' || debit_credit, account_id, posting_date, value FROM posted_lines
  UNION ALL
  SELECT 'export D', debit_account, posting_date, amount_vnd FROM silver_subsidiary_invoices
  UNION ALL
  SELECT 'export C', credit_account, posting_date, amount_vnd FROM silver_subsidiary_invoices
)
SELECT account_id, strftime(posting_date, '%Y-%m') AS posting_month,
       coalesce(account_type, 'UNMAPPED') AS account_type,
       sum(if(kind = 'ledger D', value, 0)) AS ledger_debit,
       sum(if(kind = 'ledger C', value, 0)) AS ledger_credit,
       sum(if(kind = 'export D', value, 0)) AS subsidiary_debit,
       sum(if(kind = 'export C', value, 0)) AS subsidiary_credit,
       ledger_debit + subsidiary_debit - ledger_credit - subsidiary_credit AS net_balance_vnd
FROM entries LEFT JOIN chart_of_accounts USING (account_id)
GROUP BY 1, 2, 3
