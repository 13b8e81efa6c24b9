-- uses: checked_totals
SELECT * EXCLUDE (error_reason) FROM checked_totals WHERE error_reason IS NULL
