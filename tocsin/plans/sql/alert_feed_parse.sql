WITH timed AS (
    SELECT *,
        list_transform([start_date, end_date], lambda written: if(
            regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
                AND written[:4] <> '0000',
            try_strptime(written[:16], '%Y-%m-%dT%H:%M'), NULL)) AS times,
        coalesce(end_date, '') = '' OR coalesce(times[2]::DATE = DATE '0001-01-01', false) AS is_open
    FROM alert_feed
)
SELECT record_id, fetched_at, area_id, region_id, times[1] AS start_time,
    if(is_open, NULL, times[2]) AS end_time, is_open,
    CASE
        WHEN region_id IS NULL THEN 'unknown_area'
        WHEN start_time IS NULL OR start_time < TIMESTAMP '2022-02-24' THEN 'bad_start'
        WHEN NOT is_open AND end_time IS NULL THEN 'bad_end'
        WHEN end_time < start_time THEN 'negative'
        ELSE 'accepted'
    END AS status
FROM timed LEFT JOIN region_tree_flatten USING (area_id)
