SELECT strftime(timezone('Europe/Kyiv', timezone('UTC', origin)), '%Y%m%d%H00') AS snapshot, region,
    strftime(timezone('Europe/Kyiv', timezone('UTC', utc_hour)), '%H:%M') AS slot,
    arg_max(1 / (1 + exp(-ln(p / (1 - p)) / 1.8)), step) AS probability
FROM (SELECT *, least(greatest(raw_probability, 1e-7), 1 - 1e-7) AS p FROM recursive_rollout)
JOIN regions USING (region_id)
GROUP BY ALL
