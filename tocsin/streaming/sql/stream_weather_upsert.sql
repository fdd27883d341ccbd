SELECT region_id, local_hour, pulled.* EXCLUDE (hour_no, city, local_hour)
FROM weather_pull_flatten AS pulled JOIN regions USING (city)
QUALIFY row_number() OVER (
    PARTITION BY region_id, local_hour ORDER BY fetched_at DESC, pull_id DESC, hour_no DESC) = 1
