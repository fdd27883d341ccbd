-- The last entry of each label in each published row, as a fraction.
SELECT issued_at, region, entry.label AS slot,
    CASE WHEN isnan(entry.probability) THEN NULL WHEN entry.probability > 1 THEN entry.probability / 100
        ELSE entry.probability END AS published
FROM (SELECT *, unnest(slots) AS entry, generate_subscripts(slots, 1) AS place FROM forecast_snapshots)
QUALIFY place = max(place) OVER (PARTITION BY issued_at, region, slot)
