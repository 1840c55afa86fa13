SELECT
    job,
    count(*) AS n_rows,
    CASE WHEN min(age) < max(age) THEN exp(regr_slope(ln(salary), age)) END AS yearly_factor,
    CASE WHEN min(age) < max(age) THEN exp(regr_intercept(ln(salary), age - 40)) END AS salary_at_40
FROM staff
WHERE salary > 0 AND age BETWEEN 16 AND 100
GROUP BY job
