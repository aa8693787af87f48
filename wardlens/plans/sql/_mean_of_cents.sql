(
    (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0)))::DECIMAL(24, 0) * 0.01
)::DECIMAL(22, 2)
