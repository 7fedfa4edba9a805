-- The herd and study of every game unit that has one.
SELECT unit_code, dau_id, study_id FROM game_units JOIN herds USING (dau_id)
