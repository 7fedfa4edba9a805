-- Every draw of a known run, with the run's settings.
SELECT DISTINCT r.* EXCLUDE (remarks), draw FROM model_runs r JOIN model_draws USING (run_id)
