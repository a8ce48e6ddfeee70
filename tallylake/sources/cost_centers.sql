-- Every cost center message with its typed fields.
-- uses: master_fields
SELECT * EXCLUDE (r),
       r ->> 'cost_center_id' AS cost_center_id,
       r ->> 'cost_center_name' AS cost_center_name,
       r ->> 'plant_id' AS plant_id,
       r ->> 'cc_type' AS cc_type,
       cost_center_id AS record_key
FROM master_fields
WHERE topic = 'erp.cost_centers'
