-- uses: kept(customers)
SELECT customer_id, customer_name, customer_type, tax_code, phone, email, address, city, province,
       country, sales_region, sales_channel, credit_limit, payment_terms, currency, is_active,
       created_at, _cdc_op, _cdc_ts_ms, _is_deleted
FROM kept_customers
