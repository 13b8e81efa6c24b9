WITH cells (table_name, column_name, key_value) AS (
    SELECT 'daily_inbound', 'gh_name', gh_name
    FROM daily_inbound ANTI JOIN gh_construction ON gh_code = gh_name
    UNION ALL SELECT 'daily_inbound', 'batch_number', batch_number
    FROM daily_inbound ANTI JOIN batch_master ON batch_id = batch_number
    UNION ALL SELECT 'daily_inbound', 'sku_name', i.sku_name
    FROM daily_inbound i ANTI JOIN harvest_master ON sku_variant_name = i.sku_name
    UNION ALL SELECT 'packing_house', 'gh_actual', gh_actual
    FROM packing_house ANTI JOIN gh_construction ON gh_code = gh_actual
    UNION ALL SELECT 'packing_house', 'harvest_name_final', harvest_name_final
    FROM packing_house ANTI JOIN harvest_master ON sku_name = harvest_name_final
    UNION ALL SELECT 'gh_status', 'batch_id', batch_id
    FROM gh_status ANTI JOIN batch_master USING (batch_id)
    UNION ALL SELECT 'batch_master', 'gh_name', gh_name
    FROM batch_master ANTI JOIN gh_construction ON gh_code = gh_name
    UNION ALL SELECT 'batch_master', 'vegetable_variety', vegetable_variety
    FROM batch_master ANTI JOIN vegetable_master ON vegetable_variant = vegetable_variety)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
