SELECT item_no, report_date, text_length, count(*) OVER (PARTITION BY tokens) AS copies
FROM (
    SELECT * FROM report_tokens
    QUALIFY row_number() OVER (ORDER BY text_length, item_no) BETWEEN 6 AND count(*) OVER () - 5
)
QUALIFY row_number() OVER (PARTITION BY tokens ORDER BY report_date, item_no) = 1
