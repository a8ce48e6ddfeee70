-- uses: lines
SELECT DISTINCT sha256(raw_payload) AS payload_sha256, gl_id, txn_id, amount, _cdc_op, _cdc_ts_ms
FROM lines
WHERE shape <> 'UNREADABLE'
