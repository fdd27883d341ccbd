-- Past alerts that last more than nothing and at most a day, repeats included.
SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds
FROM alert_history
WHERE end_time > start_time AND end_time <= start_time + INTERVAL 1440 MINUTE
