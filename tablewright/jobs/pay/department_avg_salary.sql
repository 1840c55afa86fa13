SELECT department, avg(salary) AS avg_salary FROM staff GROUP BY department
