-- What the source holds now: per key its newest change, unless that is a delete.
-- uses: $1
SELECT * FROM $1
WHERE record_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY record_key) AND NOT _is_deleted
