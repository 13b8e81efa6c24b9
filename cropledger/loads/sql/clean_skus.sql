SELECT
    sku_code AS harvest_code, sku_variant_name AS harvest_variant_name, sku_name AS harvest_name,
    sku_other_name AS harvest_other_name, vegetable_variant AS vegetable_variety,
    sku_category AS vegetable_category, sku_source AS vegetable_in_house, new_code,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM harvest_master
WHERE sku_code IS NOT NULL AND sku_variant_name IS NOT NULL AND sku_name IS NOT NULL
    AND sku_other_name IS NOT NULL AND sku_category IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku_code, sku_variant_name
    ORDER BY sku_name, sku_other_name, vegetable_variant, sku_category, sku_source, new_code) = 1
