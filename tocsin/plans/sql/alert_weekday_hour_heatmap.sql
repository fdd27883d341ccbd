SELECT day_of_week, lower(dayname(DATE '2024-01-01' + day_of_week)) AS day_name,
    count(*) FILTER (h = 0) AS h00, count(*) FILTER (h = 1) AS h01, count(*) FILTER (h = 2) AS h02,
    count(*) FILTER (h = 3) AS h03, count(*) FILTER (h = 4) AS h04, count(*) FILTER (h = 5) AS h05,
    count(*) FILTER (h = 6) AS h06, count(*) FILTER (h = 7) AS h07, count(*) FILTER (h = 8) AS h08,
    count(*) FILTER (h = 9) AS h09, count(*) FILTER (h = 10) AS h10, count(*) FILTER (h = 11) AS h11,
    count(*) FILTER (h = 12) AS h12, count(*) FILTER (h = 13) AS h13, count(*) FILTER (h = 14) AS h14,
    count(*) FILTER (h = 15) AS h15, count(*) FILTER (h = 16) AS h16, count(*) FILTER (h = 17) AS h17,
    count(*) FILTER (h = 18) AS h18, count(*) FILTER (h = 19) AS h19, count(*) FILTER (h = 20) AS h20,
    count(*) FILTER (h = 21) AS h21, count(*) FILTER (h = 22) AS h22, count(*) FILTER (h = 23) AS h23
FROM (SELECT unnest(range(7))::INT AS day_of_week)
LEFT JOIN (SELECT isodow(start_time) - 1 AS weekday, hour(start_time) AS h FROM plausible_alerts)
    ON weekday = day_of_week
GROUP BY day_of_week
