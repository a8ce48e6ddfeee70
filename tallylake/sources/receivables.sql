-- Every receivable message with its typed fields.
-- uses: invoice_fields(ar_bronze)
SELECT * EXCLUDE (r),
       TRY_CAST(r ->> 'ar_id' AS BIGINT) AS ar_id,
       r ->> 'customer_id' AS customer_id,
       r ->> 'payment_method' AS payment_method,
       r ->> 'sales_channel' AS sales_channel,
       ar_id AS record_key
FROM invoice_fields_ar_bronze
