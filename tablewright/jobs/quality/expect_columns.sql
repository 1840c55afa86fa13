WITH stored AS (
    SELECT list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns
    WHERE table_name = 'persons'
)
SELECT name, passed, array_to_string(names, ',') AS observed
FROM stored, LATERAL (
    VALUES
    ('exact_order', names = ['firstname', 'middlename', 'lastname', 'dob', 'gender', 'salary']),
    ('exact_reversed', names = ['salary', 'gender', 'dob', 'lastname', 'middlename', 'firstname']),
    ('exact_subset', names = ['firstname', 'lastname']),
    ('includes_pay', list_has_all(names, ['salary', 'gender'])),
    ('includes_age', list_has_all(names, ['firstname', 'age'])),
    ('includes_capital', list_has_all(names, ['Salary']))
) AS checks (name, passed)
