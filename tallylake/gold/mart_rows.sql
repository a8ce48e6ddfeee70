-- The rows of the seven scheduled marts as JSON, and one null row per mart.
-- uses: gold_revenue_by_product, gold_ar_aging, gold_ap_aging, gold_budget_vs_actual
-- uses: gold_trial_balance, gold_cash_flow_summary, gold_dq_monitoring
SELECT 'gold_revenue_by_product' AS mart, to_json(m) AS content FROM gold_revenue_by_product m
UNION ALL SELECT 'gold_ar_aging', to_json(m) FROM gold_ar_aging m
UNION ALL SELECT 'gold_ap_aging', to_json(m) FROM gold_ap_aging m
UNION ALL SELECT 'gold_budget_vs_actual', to_json(m) FROM gold_budget_vs_actual m
UNION ALL SELECT 'gold_trial_balance', to_json(m) FROM gold_trial_balance m
UNION ALL SELECT 'gold_cash_flow_summary', to_json(m) FROM gold_cash_flow_summary m
UNION ALL SELECT 'gold_dq_monitoring', to_json(m) FROM gold_dq_monitoring m
UNION ALL SELECT unnest(['gold_revenue_by_product', 'gold_ar_aging', 'gold_ap_aging',
                         'gold_budget_vs_actual', 'gold_trial_balance', 'gold_cash_flow_summary',
                         'gold_dq_monitoring']), NULL
