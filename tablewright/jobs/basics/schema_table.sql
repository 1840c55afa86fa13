SELECT
    table_name,
    (ordinal_position - 1)::INTEGER AS ordinal,
    column_name AS name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS type,
    is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name IN ('persons', 'staff', 'check_log')
