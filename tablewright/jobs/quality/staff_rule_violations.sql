SELECT staff_id, 'name_present' AS rule, name AS observed FROM staff WHERE coalesce(name, '') = ''
UNION ALL
SELECT staff_id, 'department_present', department FROM staff WHERE coalesce(department, '') = ''
UNION ALL
SELECT staff_id, 'age_in_range', age::VARCHAR FROM staff WHERE (age BETWEEN 16 AND 100) IS NOT TRUE
UNION ALL
SELECT staff_id, 'salary_not_negative', salary::VARCHAR FROM staff WHERE (salary >= 0) IS NOT TRUE
