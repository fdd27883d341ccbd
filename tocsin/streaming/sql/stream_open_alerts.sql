SELECT region_id, count(*) FILTER (is_open) AS open_alerts, count(*) FILTER (NOT is_open) AS closed_alerts,
    open_alerts > 0 AS is_alarmed, min(start_time) FILTER (is_open) AS open_since, max(end_time) AS last_end
FROM latest_alert_states
GROUP BY region_id
