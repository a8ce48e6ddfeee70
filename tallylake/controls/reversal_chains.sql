-- uses: current(headers)
WITH RECURSIVE pointers AS (
  SELECT h.txn_id, min(t.txn_id) AS target
  FROM current_headers h
  LEFT JOIN current_headers t ON t.doc_number = h.reversal_doc AND t.company_code = h.company_code
  WHERE h.reversal_doc IS NOT NULL
  GROUP BY h.txn_id
), walks AS (
  SELECT txn_id, target, [txn_id] AS visited FROM pointers
  UNION ALL
  SELECT w.txn_id, p.target, list_append(w.visited, w.target)
  FROM walks w JOIN pointers p ON p.txn_id = w.target
  WHERE NOT list_contains(w.visited, w.target)
)
SELECT txn_id,
       CASE WHEN target IS NULL THEN 'DANGLING' WHEN list_contains(visited, target) THEN 'CYCLE'
            ELSE 'RESOLVED' END AS outcome,
       if(outcome = 'RESOLVED', target, NULL) AS original_txn_id,
       if(outcome = 'RESOLVED', len(visited), NULL)::INT AS depth,
       depth % 2 = 1 AS cancels_original
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY txn_id)
