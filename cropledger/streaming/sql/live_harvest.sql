-- uses: inbound_daily_append
SELECT * EXCLUDE (loading_datetime) FROM inbound_daily_append
