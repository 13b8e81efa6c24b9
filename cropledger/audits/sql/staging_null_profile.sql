WITH cells (table_name, column_name, text) AS (
    SELECT 'daily_inbound', * FROM (SELECT COLUMNS(*)::VARCHAR FROM daily_inbound)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'packing_house', * FROM (SELECT COLUMNS(*)::VARCHAR FROM packing_house)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'cogs_transaction', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cogs_transaction)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'gh_status', * FROM (SELECT COLUMNS(*)::VARCHAR FROM gh_status)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'batch_master', * FROM (SELECT COLUMNS(*)::VARCHAR FROM batch_master)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'gh_construction', * FROM (SELECT COLUMNS(*)::VARCHAR FROM gh_construction)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'pic_allocation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pic_allocation)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'mitra_group', * FROM (SELECT COLUMNS(*)::VARCHAR FROM mitra_group)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'harvest_master', * FROM (SELECT COLUMNS(*)::VARCHAR FROM harvest_master)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'vegetable_master', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vegetable_master)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'cogs_uom', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cogs_uom)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*))
    UNION ALL SELECT 'ideal_yield', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ideal_yield)
        UNPIVOT INCLUDE NULLS (text FOR name IN (*)))
SELECT
    c.table_name, c.column_name, count(cells.table_name) AS row_count,
    row_count - count(text) + count(*) FILTER (text = 'nan' AND data_type = 'DOUBLE') AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    (null_rows + empty_rows) / nullif(row_count, 0) AS missing_share
FROM information_schema.columns c LEFT JOIN cells USING (table_name, column_name)
WHERE c.table_name IN (
    'daily_inbound', 'packing_house', 'cogs_transaction', 'gh_status', 'batch_master',
    'gh_construction', 'pic_allocation', 'mitra_group', 'harvest_master', 'vegetable_master',
    'cogs_uom', 'ideal_yield')
GROUP BY c.table_name, c.column_name
