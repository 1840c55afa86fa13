WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM people_lines
), members AS (
    SELECT
        member.key AS field,
        member.value::VARCHAR AS json,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
            WHEN regexp_full_match(member.value, '-?[0-9]+') THEN 'integer'
            ELSE 'fraction'
        END AS kind
    FROM objects, json_each(record) AS member
)
SELECT
    (row_number() OVER (ORDER BY field) - 1)::INTEGER AS ordinal,
    field,
    CASE list_sort(list(DISTINCT kind) FILTER (kind != 'null'))
        WHEN ['integer'] THEN
            if(bool_and(kind = 'null' OR try_cast(json AS BIGINT) IS NOT NULL), 'bigint', 'double')
        WHEN ['fraction'] THEN 'double'
        WHEN ['fraction', 'integer'] THEN 'double'
        WHEN ['boolean'] THEN 'boolean'
        WHEN ['array'] THEN 'array'
        WHEN ['object'] THEN 'struct'
        ELSE 'string'
    END AS type,
    count(*) AS n_present,
    count(*) FILTER (kind = 'null') AS n_null
FROM members
GROUP BY field
