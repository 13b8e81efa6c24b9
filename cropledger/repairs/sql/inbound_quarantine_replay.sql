-- uses: inbound_daily_errors, known_greenhouses, clean_skus, clean_batches
WITH known (kind, spelling) AS (
    SELECT 'greenhouse', gh_code FROM known_greenhouses
    UNION SELECT 'variant', harvest_variant_name FROM clean_skus
    UNION SELECT 'batch', batch_id FROM clean_batches),
used (kind, typed) AS (
    SELECT 'greenhouse', gh_name FROM inbound_daily_errors
    UNION SELECT 'variant', harvest_variant_name FROM inbound_daily_errors
    UNION SELECT 'batch', batch_number FROM inbound_daily_errors),
fixes AS (
    SELECT kind, typed, CASE WHEN bool_or(spelling = typed) THEN typed
        WHEN count(*) = 1 THEN min(spelling) END AS fixed
    FROM used JOIN known USING (kind)
    WHERE translate(regexp_replace(typed, '[\t-\r\x85\pZ]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(regexp_replace(spelling, '[\t-\r\x85\pZ]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    GROUP BY kind, typed)
SELECT
    harvest_date, batch_number, gh_name, harvest_variant_name, bruto_kg,
    g.fixed AS fixed_gh_name, v.fixed AS fixed_variant, b.fixed AS fixed_batch_id,
    g.fixed || v.fixed || b.fixed IS NOT NULL AS recovered
FROM inbound_daily_errors
LEFT JOIN fixes g ON g.kind = 'greenhouse' AND g.typed = gh_name
LEFT JOIN fixes v ON v.kind = 'variant' AND v.typed = harvest_variant_name
LEFT JOIN fixes b ON b.kind = 'batch' AND b.typed = batch_number
