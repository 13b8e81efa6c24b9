-- The cost log with empty text and NaN as null.
SELECT
    nullif(usage_id, '') AS usage_id, nullif(item_name, '') AS item_name,
    nullif(category_1, '') AS category_1, nullif(category_level_2, '') AS category_level_2,
    nullif(usage_location, '') AS usage_location, usage_date, usage_month,
    if(isnan(quantity_used), NULL, quantity_used) AS quantity_used, nullif(units, '') AS units,
    nullif(site, '') AS site, nullif(leafy_or_hardy, '') AS leafy_or_hardy,
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(usage_value), NULL, usage_value) AS usage_value,
    nullif(currency, '') AS currency, if(isnan(kurs), NULL, kurs) AS kurs,
    if(isnan(final_usage), NULL, final_usage) AS final_usage,
    nullif(store_location, '') AS store_location, synced_at
FROM cogs_transaction
