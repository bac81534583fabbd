SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY division ORDER BY age) AS survival
FROM (
    SELECT division, age, (sum(count(*)) OVER (PARTITION BY division ORDER BY age DESC))::BIGINT AS at_risk,
        count(closing) AS closed
    FROM (
        SELECT *, ((coalesce(closing, data) - opening) // 365)::INT AS age
        FROM {{lifespans}}
        WHERE division IS NOT NULL AND coalesce(closing, data) >= opening
    )
    GROUP BY division, age
)
