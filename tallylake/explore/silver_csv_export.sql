-- uses: silver_customers
SELECT customer_id, customer_name, tax_code, phone, email, address, province, credit_limit,
       is_active, created_at, _is_deleted
FROM silver_customers
