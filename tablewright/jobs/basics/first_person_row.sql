SELECT *
FROM persons
ORDER BY
    salary DESC NULLS LAST,
    firstname NULLS FIRST,
    middlename NULLS FIRST,
    lastname NULLS FIRST,
    dob NULLS FIRST,
    gender NULLS FIRST
LIMIT 1
