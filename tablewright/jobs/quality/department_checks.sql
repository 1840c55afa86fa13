WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS rank
    FROM staff
), checks AS (
    SELECT
        department,
        count(salary) = count(*) AS salaries_filled,
        count(*) FILTER (salary < 0) = 0 AS none_negative,
        (avg(age) BETWEEN 35 AND 45) IS TRUE AS mean_age_near_40,
        bool_or(rank = 2) AS has_ranks_1_and_2
    FROM ranked
    GROUP BY department
)
SELECT
    *,
    salaries_filled::BIGINT + none_negative::BIGINT + mean_age_near_40::BIGINT
        + has_ranks_1_and_2::BIGINT AS passed,
    4 - passed AS failed,
    passed = 4 AS all_passed
FROM checks
