-- uses: typed_bookings
SELECT
    * EXCLUDE (synced_at),
    if(synced_at < TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01 01:00:00',
        TIMESTAMP '2025-07-01 01:00:00') AS loading_datetime,
    CASE WHEN synced_at < TIMESTAMP '2025-01-01' THEN 'kept'
        WHEN min(synced_at) OVER (PARTITION BY usage_id) < TIMESTAMP '2025-01-01' THEN 'updated'
        ELSE 'inserted' END AS last_action
FROM typed_bookings
WHERE usage_id IS NOT NULL AND quantity_used IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY usage_id ORDER BY
    synced_at DESC, item_name DESC, category_1 DESC, category_level_2 DESC, usage_location DESC,
    usage_date DESC, usage_month DESC, quantity_used DESC, units DESC, site DESC,
    leafy_or_hardy DESC, unit_price DESC, usage_value DESC, currency DESC, kurs DESC,
    final_usage DESC, store_location DESC) = 1
