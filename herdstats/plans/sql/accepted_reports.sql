-- The usable harvest reports, once each, with their herd and study.
-- uses: unit_herds
SELECT DISTINCT * EXCLUDE (received_at) FROM harvest_reports JOIN unit_herds USING (unit_code)
WHERE yr IS NOT NULL AND age IN (2, 3) AND sex IN (1, 2) AND harvested >= 0
