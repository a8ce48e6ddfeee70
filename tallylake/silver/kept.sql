-- Per key the newest accepted change that is no delete, else the newest delete, marked as
-- deleted when the newest accepted message of all is one.
-- uses: $1
SELECT * REPLACE (arg_max(_is_deleted, seq) OVER (PARTITION BY record_key) AS _is_deleted)
FROM $1 AS m
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY m._is_deleted, seq DESC) = 1
