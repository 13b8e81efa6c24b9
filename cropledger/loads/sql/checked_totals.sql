-- uses: daily_totals, known_greenhouses, clean_skus, clean_batches
SELECT *, nullif(concat(
    if(gh_name IN (FROM known_greenhouses), '', 'Invalid GH code; '),
    if(harvest_variant_name IN (SELECT harvest_variant_name FROM clean_skus), '',
        'Invalid harvest variant name; '),
    if(batch_id IN (SELECT batch_id FROM clean_batches), '', 'Invalid batch ID; ')), '')
    AS error_reason
FROM daily_totals
