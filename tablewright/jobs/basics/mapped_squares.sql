SELECT try_cast(number::HUGEINT * number AS BIGINT) AS value FROM numbers
