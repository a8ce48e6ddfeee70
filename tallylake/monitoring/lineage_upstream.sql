WITH RECURSIVE edges AS (
  SELECT node_id AS child, unnest(depends_on) AS parent FROM model_manifest
  UNION
  SELECT node_id, 'source.silver.' || unnest(regexp_extract_all(
           model_sql, 'silver_source\((''[^''"\r\n]+''|"[^''"\r\n]+")\)', 1))[2:-2]
  FROM model_manifest
  WHERE resource_type = 'model'
), levels AS (
  SELECT node_id AS model_id, 0 AS distance, [node_id] AS newest, [node_id] AS seen
  FROM model_manifest
  WHERE resource_type = 'model'
  UNION ALL
  SELECT model_id, distance + 1, list(DISTINCT parent), list_concat(seen, list(DISTINCT parent))
  FROM (SELECT *, unnest(newest) AS child FROM levels) JOIN edges USING (child)
  WHERE NOT list_contains(seen, parent)
  GROUP BY model_id, distance, seen
)
SELECT model_id, upstream_id, coalesce(resource_type, 'missing') AS upstream_type, distance
FROM (SELECT *, unnest(newest) AS upstream_id FROM levels WHERE distance > 0)
LEFT JOIN model_manifest ON node_id = upstream_id
