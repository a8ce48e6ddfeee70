-- uses: kept(vendors)
SELECT vendor_id, vendor_name, vendor_type, tax_code, phone, email, address, city, country,
       bank_name, bank_account, payment_terms, currency, is_active, created_at,
       _cdc_op, _cdc_ts_ms, _is_deleted
FROM kept_vendors
