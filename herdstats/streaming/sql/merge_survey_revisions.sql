-- uses: current_surveys
SELECT * FROM current_surveys
