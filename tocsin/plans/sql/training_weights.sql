WITH aged AS (
    SELECT region_id, utc_hour, alarm, alarm <> alarm_status_lags[1] AS changed,
        date_diff('hour', utc_hour, max(utc_hour) OVER ()) AS age
    FROM panel_core
), train AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY changed) AS alike,
        count(*) OVER (PARTITION BY alarm) AS in_class
    FROM aged
    WHERE age BETWEEN 169 AND 450 * 24
)
SELECT region_id, utc_hour, 'train' AS role, if(changed, (n - alike) / alike, 1) AS transition_weight,
    if(alarm = 1, (n - in_class) / in_class, 1) AS class_weight, transition_weight * class_weight AS weight,
    n / (2 * in_class) AS balanced_weight
FROM train
UNION ALL
SELECT region_id, utc_hour, 'test', NULL, NULL, NULL, NULL FROM aged WHERE age < 168
