-- uses: current(customers), current(vendors), current(cost_centers)
SELECT 'CUSTOMER' AS kind, customer_id AS master_id, customer_name AS master_name,
       customer_type AS master_type, payment_terms, currency
FROM current_customers WHERE is_active
UNION ALL
SELECT 'VENDOR', vendor_id, vendor_name, vendor_type, payment_terms, currency
FROM current_vendors WHERE is_active
UNION ALL
SELECT 'COST_CENTER', cost_center_id, cost_center_name, cc_type, NULL, NULL
FROM current_cost_centers WHERE is_active
UNION ALL
SELECT 'ACCOUNT', account_id, account_name, account_type, NULL, currency
FROM chart_of_accounts WHERE is_active
UNION ALL
SELECT 'PLANT', plant_id, plant_name, plant_type, NULL, NULL FROM plants WHERE is_active
