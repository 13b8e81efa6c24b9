-- The inbound sheet with a real date, and NaN as null.
SELECT
    CASE WHEN regexp_full_match(harvest_date, '\d{4}-\d\d-\d\d')
        AND harvest_date > '0001'
        THEN try_cast(harvest_date AS DATE) END AS harvest_date,
    batch_number AS batch_id, gh_name, sku_name AS harvest_variant_name, harvester_name,
    if(isnan(bruto_kg), NULL, bruto_kg) AS bruto_kg, synced_at
FROM daily_inbound
