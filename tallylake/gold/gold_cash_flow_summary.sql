-- uses: silver_transactions
SELECT company_code, fiscal_year, fiscal_period, posting_month,
       CASE WHEN doc_type = 'DZ' THEN 'INFLOW_AR_COLLECTION'
            WHEN doc_type = 'KZ' THEN 'OUTFLOW_AP_PAYMENT'
            WHEN doc_type IN ('RV', 'DR') THEN 'REVENUE_INVOICE'
            WHEN doc_type IN ('KR', 'RE') THEN 'PURCHASE_INVOICE'
            WHEN doc_type = 'SA' THEN 'GENERAL_POSTING'
            WHEN doc_type = 'WA' THEN 'GOODS_MOVEMENT'
            ELSE 'OTHER' END AS flow_category,
       count(*) AS num_transactions,
       round(sum(total_debit), 0) AS total_debit_vnd,
       round(sum(total_credit), 0) AS total_credit_vnd,
       round(sum(total_credit) - sum(total_debit), 0) AS net_flow_vnd
FROM silver_transactions
WHERE NOT _is_deleted AND status = 'POSTED'
GROUP BY ALL
