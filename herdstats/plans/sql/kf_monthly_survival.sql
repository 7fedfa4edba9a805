-- uses: survival_logits
SELECT run_id, draw, dau_id, sex, yr, mon, 1 / (1 + exp(-a)) AS s FROM survival_logits WHERE model_family = 'kf'
