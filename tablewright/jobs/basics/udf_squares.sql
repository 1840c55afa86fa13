SELECT number, try_cast(number::HUGEINT * number AS BIGINT) AS squared FROM numbers
