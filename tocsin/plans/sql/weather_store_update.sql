SELECT * EXCLUDE (pull_id, hour_no, fetched_at), if(pull_id IS NULL, 'history', 'pull') AS source
FROM (SELECT * FROM weather_history_prepare UNION ALL BY NAME SELECT * FROM weather_pull_flatten)
QUALIFY row_number() OVER (
    PARTITION BY city, local_hour ORDER BY fetched_at DESC NULLS LAST, pull_id DESC, hour_no DESC) = 1
