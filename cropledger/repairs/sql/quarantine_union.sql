-- uses: inbound_daily_errors, gh_master_load, batch_master_load, gh_status_load
SELECT job, gh_name, batch_id, vegetable_variety, harvest_date, bruto_kg, flagging, reason
FROM (
    SELECT
        'inbound_daily_errors' AS job, gh_name, batch_number AS batch_id, harvest_date, bruto_kg,
        error_reason AS reason
    FROM inbound_daily_errors
    UNION ALL BY NAME
    SELECT 'gh_master_load' AS job, gh_code AS gh_name, flagging
    FROM gh_master_load WHERE outcome = 'error'
    UNION ALL BY NAME
    SELECT
        'batch_master_load' AS job, gh_name, batch_id, vegetable_variety, flagging,
        error_type AS reason
    FROM batch_master_load WHERE outcome = 'error'
    UNION ALL BY NAME
    SELECT 'gh_status_load' AS job, gh_name, batch_id, vegetable_variety, error_flag AS reason
    FROM gh_status_load WHERE outcome = 'error')
