-- uses: silver_customers
SELECT sha256(customer_id || '-demo_salt') AS customer_id, customer_name, customer_type, province,
       CASE WHEN last_at > 2 THEN email[1] || '****' || email[last_at:]
            WHEN last_at = 2 THEN email[1] || '**' || email[2:]
            ELSE email END AS email,
       array_to_string(list_transform(
         range(1, length(phone) + 1),
         lambda i: if(regexp_full_match(phone[i:i + 3], '[0-9]{4}'), '*', phone[i])
       ), '') AS phone,
       tax_code[1:4] || repeat('*', length(tax_code) - 4) AS tax_code
FROM (SELECT *, length(regexp_extract(email, '(?s)^.*@')) AS last_at FROM silver_customers)
WHERE NOT _is_deleted
