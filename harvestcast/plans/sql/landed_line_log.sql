WITH known AS (
    SELECT DISTINCT q.feed_id, q.file_id, q.line_no, f.delivered_at, q.date, q.value
    FROM quote_lines q LEFT JOIN feed_files f USING (file_id)
)
SELECT row_number() OVER (ORDER BY delivered_at NULLS LAST, file_id, line_no) AS seq,
       feed_id, file_id, line_no, delivered_at, date, value
FROM known
