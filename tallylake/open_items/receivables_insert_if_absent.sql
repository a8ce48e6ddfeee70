-- uses: receivables
SELECT kafka_partition, kafka_offset, invoice_no, ar_id, customer_id, invoice_date, due_date,
       amount, currency, status
FROM receivables
WHERE NOT _is_deleted AND _cdc_op IN ('c', 'r')
QUALIFY invoice_no IS NULL OR arrival = min(arrival) OVER (PARTITION BY invoice_no)
