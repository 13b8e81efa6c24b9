-- uses: typed_weighings, known_greenhouses, clean_skus, clean_batches
SELECT if(error_reason IS NULL, 'passed', 'error') AS outcome, *
FROM (
    SELECT * EXCLUDE (harvester_name), nullif(concat(
        if(gh_name IN (FROM known_greenhouses), '', 'Invalid GH code; '),
        if(harvest_variant_name IN (SELECT harvest_variant_name FROM clean_skus), '',
            'Invalid harvest variant name; '),
        if(batch_id IN (SELECT batch_id FROM clean_batches), '', 'Invalid batch ID; '),
        if(bruto_kg IS NULL, 'Missing bruto_kg; ', ''),
        if(harvest_date IS NULL, 'Missing date; ', ''),
        if(batch_id IS NULL, 'Missing batch_id; ', ''),
        if(gh_name IS NULL, 'Missing gh_name; ', ''),
        if(harvest_variant_name IS NULL, 'Missing harvest_variant_name; ', '')), '') AS error_reason
    FROM typed_weighings)
