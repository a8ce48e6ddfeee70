-- Every vendor message with its typed fields.
-- uses: master_fields
SELECT * EXCLUDE (r),
       r ->> 'vendor_id' AS vendor_id,
       r ->> 'vendor_name' AS vendor_name,
       r ->> 'vendor_type' AS vendor_type,
       r ->> 'bank_name' AS bank_name,
       r ->> 'bank_account' AS bank_account,
       vendor_id AS record_key,
       record_key IS NOT NULL AS accepted
FROM master_fields
WHERE topic = 'erp.vendors'
