-- Every draw with each herd of its study and each year of its run.
-- uses: run_draws
SELECT d.*, dau_id, unnest(range(d.first_yr, last_yr + 1))::INT AS yr FROM run_draws d JOIN herds USING (study_id)
