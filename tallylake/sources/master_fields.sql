-- Every master data message with the fields that its topics share.
-- uses: decoded(master_bronze)
SELECT *,
       r ->> 'tax_code' AS tax_code,
       r ->> 'phone' AS phone,
       r ->> 'email' AS email,
       r ->> 'address' AS address,
       r ->> 'city' AS city,
       r ->> 'country' AS country,
       r ->> 'payment_terms' AS payment_terms,
       r ->> 'currency' AS currency,
       CASE WHEN json_type(r, '$.is_active') = 'BOOLEAN' THEN (r ->> 'is_active') = 'true' END
         AS is_active,
       make_timestamptz(TRY_CAST(r ->> 'created_at' AS BIGINT)) AS created_at
FROM decoded_master_bronze
