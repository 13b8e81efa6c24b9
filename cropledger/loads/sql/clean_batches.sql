-- uses: batch_master_load
SELECT * EXCLUDE (outcome, error_type, error_description, flagging)
FROM batch_master_load
WHERE outcome = 'passed'
