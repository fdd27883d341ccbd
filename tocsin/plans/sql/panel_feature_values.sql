-- The panel with one row per feature.
UNPIVOT (
    SELECT * EXCLUDE (alarm_status_lags, alarms_count_lags)
    FROM panel_core JOIN alarm_lag_features USING (region_id, utc_hour, alarm, neighbor_alarm_count)
)
ON COLUMNS(* EXCLUDE (region_id, utc_hour, alarm)) INTO NAME feature VALUE value
