SELECT feed_id, file_id, line_no, date, value AS price,
       (SELECT max(delivered_at) FROM feed_files) - INTERVAL 3 HOUR AS date_load_hour
FROM quote_lines
