-- uses: mart_rows
WITH required (mart, names) AS (
  VALUES
    ('gold_revenue_by_product', 'product_line posting_month revenue_vnd num_transactions'),
    ('gold_ar_aging', 'customer_id aging_bucket total_outstanding_vnd invoice_month'),
    ('gold_ap_aging', 'vendor_id aging_bucket total_outstanding_vnd'),
    ('gold_budget_vs_actual', 'cost_center fiscal_year fiscal_period variance_vnd'),
    ('gold_trial_balance',
     'account_id fiscal_year total_debit_vnd total_credit_vnd net_balance_vnd'),
    ('gold_cash_flow_summary',
     'company_code posting_month flow_category total_debit_vnd total_credit_vnd'),
    ('gold_dq_monitoring', 'source_table error_type quarantine_date error_count')
), listed (mart, column_name, allowed) AS (
  VALUES
    ('gold_ar_aging', 'aging_bucket', 'PAID CURRENT 1_30_DAYS 31_60_DAYS 61_90_DAYS OVER_90_DAYS'),
    ('gold_ap_aging', 'aging_bucket', 'PAID CURRENT 1_30_DAYS 31_60_DAYS 61_90_DAYS OVER_90_DAYS'),
    ('gold_budget_vs_actual', 'status_flag', 'OVER_BUDGET UNDER_BUDGET ON_TRACK'),
    ('gold_cash_flow_summary', 'flow_category',
     'INFLOW_AR_COLLECTION OUTFLOW_AP_PAYMENT REVENUE_INVOICE PURCHASE_INVOICE GENERAL_POSTING '
     || 'GOODS_MOVEMENT OTHER')
), tests AS (
  SELECT mart, unnest(split(names, ' ')) AS column_name, 'not_null' AS test, NULL AS allowed
  FROM required
  UNION ALL
  SELECT mart, column_name, 'accepted_values', split(allowed, ' ') FROM listed
)
SELECT mart, column_name, test, count(content) AS row_count,
       count(content) FILTER (if(test = 'not_null', (content ->> column_name) IS NULL,
                                 NOT list_contains(allowed, content ->> column_name)))
         AS failing_rows,
       failing_rows = 0 AS passed
FROM tests JOIN mart_rows USING (mart)
GROUP BY mart, column_name, test
