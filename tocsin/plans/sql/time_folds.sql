WITH numbered AS (
    SELECT utc_hour, alarm, dense_rank() OVER (ORDER BY utc_hour) - 1 AS number
    FROM panel_core
), sides AS (
    SELECT *, n // 11 AS size, n - (10 - fold) * size AS first_test,
        number < first_test - 24 AND number >= first_test - 24 - 10800 AS trains,
        number >= first_test AND number < first_test + size AS tests
    FROM (
        SELECT *, unnest(range(10))::INT AS fold
        FROM (SELECT *, max(number) OVER () + 1 AS n FROM numbered)
    )
)
SELECT fold,
    min(utc_hour) FILTER (trains) AS train_start, max(utc_hour) FILTER (trains) AS train_end,
    min(utc_hour) FILTER (tests) AS test_start, max(utc_hour) FILTER (tests) AS test_end,
    count(*) FILTER (trains) AS train_rows, count(*) FILTER (tests) AS test_rows,
    count(*) FILTER (tests AND alarm = 1) AS test_positives
FROM sides
GROUP BY fold
HAVING train_rows > 0 AND test_rows > 0
