-- uses: v2_records
SELECT * EXCLUDE (layout) FROM v2_records WHERE layout = 'mixed'
