-- Every payable message with its typed fields.
-- uses: invoice_fields(ap_bronze)
SELECT * EXCLUDE (r),
       TRY_CAST(r ->> 'ap_id' AS BIGINT) AS ap_id,
       r ->> 'vendor_id' AS vendor_id,
       r ->> 'purchase_order' AS purchase_order,
       r ->> 'vendor_type' AS vendor_type,
       ap_id AS record_key
FROM invoice_fields_ap_bronze
