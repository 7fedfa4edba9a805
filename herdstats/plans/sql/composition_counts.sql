-- uses: current_surveys
SELECT dau_id, yr, study_id, count(*) AS n_surveys,
    sum(s.young)::BIGINT AS young, sum(s.female)::BIGINT AS female, sum(s.male)::BIGINT AS male,
    sum(s.young) / sum(classified) AS py, sum(s.female) / sum(classified) AS paf, sum(s.male) / sum(classified) AS pam,
    sum(s.young) / nullif(sum(s.female), 0) AS yf, sum(s.male) / nullif(sum(s.female), 0) AS mf
FROM current_surveys s JOIN herds USING (dau_id) WHERE verdict = 'valid' GROUP BY ALL
