SELECT region_id, local_hour, region, 1 AS alarm, min(fetched_at) AS first_seen
FROM feed_hours JOIN regions USING (region_id)
GROUP BY region_id, local_hour, region
