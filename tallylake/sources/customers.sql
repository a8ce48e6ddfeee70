-- Every customer message with its typed fields.
-- uses: master_fields
SELECT * EXCLUDE (r),
       r ->> 'customer_id' AS customer_id,
       r ->> 'customer_name' AS customer_name,
       r ->> 'customer_type' AS customer_type,
       r ->> 'province' AS province,
       r ->> 'sales_region' AS sales_region,
       r ->> 'sales_channel' AS sales_channel,
       TRY_CAST(r ->> 'credit_limit' AS DECIMAL(18, 2)) AS credit_limit,
       customer_id AS record_key,
       record_key IS NOT NULL AS accepted
FROM master_fields
WHERE topic = 'erp.customers'
