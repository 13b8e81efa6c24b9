-- uses: surrogate_keys
WITH checked AS (
    SELECT *, (
        batch_number IN (SELECT batch_id FROM batch_master)
        AND gh_name IN (
            SELECT gh_code FROM gh_construction UNION SELECT nama_gh FROM gh_construction)
        AND sku_name IN (SELECT sku_variant_name FROM harvest_master)) IS NOT TRUE AS fk_error
    FROM surrogate_keys)
SELECT 'passed' AS outcome, * EXCLUDE (fk_error, key_error)
FROM checked WHERE NOT fk_error AND NOT key_error
UNION ALL
SELECT 'fk_error', * EXCLUDE (fk_error, key_error, surrogate_key), NULL FROM checked WHERE fk_error
UNION ALL
SELECT 'key_error', * EXCLUDE (fk_error, key_error) FROM checked WHERE key_error
