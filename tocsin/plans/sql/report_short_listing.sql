SELECT item_no, url, report_date, text_length, row_number() OVER (ORDER BY text_length, item_no) AS place
FROM current_reports
WHERE text_length < 1500
