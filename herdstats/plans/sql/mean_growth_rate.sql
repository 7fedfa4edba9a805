-- uses: growth_rates
SELECT run_id, draw, dau_id, (count(*) - 1)::INT AS n_steps, count(log_growth)::INT AS n_defined,
    if(n_defined = n_steps, exp(avg(log_growth)), NULL) AS mean_growth
FROM growth_rates GROUP BY run_id, draw, dau_id
