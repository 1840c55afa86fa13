SELECT
    number,
    (number::HUGEINT * number)::DECIMAL(38, 0) AS squared,
    number::HUGEINT * number <= 2147483647 AS fits_32_bits
FROM numbers
