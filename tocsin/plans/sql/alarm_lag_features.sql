SELECT region_id, utc_hour, alarm,
    own[1] AS alarm_status_1h_ago, own[2] AS alarm_status_2h_ago, own[3] AS alarm_status_3h_ago,
    own[4] AS alarm_status_4h_ago, own[5] AS alarm_status_5h_ago, own[6] AS alarm_status_6h_ago,
    own[7] AS alarm_status_7h_ago, own[8] AS alarm_status_8h_ago, own[9] AS alarm_status_9h_ago,
    own[10] AS alarm_status_10h_ago, own[11] AS alarm_status_11h_ago, own[12] AS alarm_status_12h_ago,
    own[13] AS alarm_status_13h_ago, own[14] AS alarm_status_14h_ago, own[15] AS alarm_status_15h_ago,
    own[16] AS alarm_status_16h_ago, own[17] AS alarm_status_17h_ago, own[18] AS alarm_status_18h_ago,
    own[19] AS alarm_status_19h_ago, own[20] AS alarm_status_20h_ago, own[21] AS alarm_status_21h_ago,
    own[22] AS alarm_status_22h_ago, own[23] AS alarm_status_23h_ago, own[24] AS alarm_status_24h_ago,
    total[1] AS alarms_count_1h_ago, total[2] AS alarms_count_2h_ago, total[3] AS alarms_count_3h_ago,
    total[4] AS alarms_count_4h_ago, total[5] AS alarms_count_5h_ago, total[6] AS alarms_count_6h_ago,
    total[7] AS alarms_count_7h_ago, total[8] AS alarms_count_8h_ago, total[9] AS alarms_count_9h_ago,
    total[10] AS alarms_count_10h_ago, total[11] AS alarms_count_11h_ago, total[12] AS alarms_count_12h_ago,
    total[13] AS alarms_count_13h_ago, total[14] AS alarms_count_14h_ago, total[15] AS alarms_count_15h_ago,
    total[16] AS alarms_count_16h_ago, total[17] AS alarms_count_17h_ago, total[18] AS alarms_count_18h_ago,
    total[19] AS alarms_count_19h_ago, total[20] AS alarms_count_20h_ago, total[21] AS alarms_count_21h_ago,
    total[22] AS alarms_count_22h_ago, total[23] AS alarms_count_23h_ago, total[24] AS alarms_count_24h_ago,
    neighbor_alarm_count
FROM (SELECT *, alarm_status_lags AS own, alarms_count_lags AS total FROM alarm_lag_lists)
