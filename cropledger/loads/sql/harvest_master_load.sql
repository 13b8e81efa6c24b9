-- uses: clean_skus
SELECT 'passed' AS outcome, * FROM clean_skus
UNION ALL
SELECT 'error', * FROM clean_skus
WHERE vegetable_variety IS NULL OR vegetable_in_house IS NULL OR new_code IS NULL
