SELECT
    row_number() OVER (ORDER BY
        synced_at DESC, harvest_date, batch_number, gh_name, sku_name, harvester_name,
        bruto_kg)::INT AS preview_no,
    *
FROM (SELECT * REPLACE (if(isnan(bruto_kg), NULL, bruto_kg) AS bruto_kg) FROM daily_inbound)
QUALIFY preview_no <= 5
