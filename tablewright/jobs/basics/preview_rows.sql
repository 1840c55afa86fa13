WITH shown AS (
    SELECT
        row_number() OVER (ORDER BY staff.staff_id)::INTEGER AS position,
        coalesce(COLUMNS(*)::VARCHAR, 'NULL')
            .replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r')
    FROM staff
    ORDER BY position
    LIMIT 20
)
SELECT position, regexp_replace(COLUMNS(* EXCLUDE position), '^(.{17}).{4,}$', '\1...') FROM shown
