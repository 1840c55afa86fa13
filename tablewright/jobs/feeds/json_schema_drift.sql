WITH objects AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM (SELECT DISTINCT * FROM people_lines)
), members AS (
    SELECT
        feed,
        received_at,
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
    feed,
    field,
    kind,
    count(*) AS n_lines,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    count(nullif(kind, 'null')) OVER (PARTITION BY feed, field) > 1 AS mixed
FROM members
GROUP BY feed, field, kind
