SELECT 'vegetable_master' AS table_name, count(*) AS record_count FROM vegetable_master
UNION ALL SELECT 'harvest_master', count(*) FROM harvest_master
UNION ALL SELECT 'gh_construction', count(*) FROM gh_construction
UNION ALL SELECT 'batch_master', count(*) FROM batch_master
UNION ALL SELECT 'pic_allocation', count(*) FROM pic_allocation
UNION ALL SELECT 'mitra_group', count(*) FROM mitra_group
UNION ALL SELECT 'gh_status', count(*) FROM gh_status
UNION ALL SELECT 'daily_inbound', count(*) FROM daily_inbound
