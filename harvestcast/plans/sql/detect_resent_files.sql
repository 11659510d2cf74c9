WITH d AS (SELECT DISTINCT file_id, line_no, date, value FROM quote_lines),
content AS (
    SELECT f.file_id, f.feed_id, f.file_name, f.delivered_at,
           coalesce((SELECT list(struct_pack(l := line_no, d := date, v := value) ORDER BY line_no, date NULLS FIRST, value NULLS FIRST)
                     FROM d WHERE d.file_id = f.file_id), []) AS rows_
    FROM feed_files f
),
r AS (
    SELECT *, row_number() OVER w AS pos, first_value(file_id) OVER w AS orig_id, first_value(delivered_at) OVER w AS orig_at
    FROM content WINDOW w AS (PARTITION BY feed_id, file_name, rows_ ORDER BY delivered_at, file_id)
)
SELECT file_id, orig_id AS original_file_id, feed_id, file_name,
       (epoch_us(delivered_at) - epoch_us(orig_at)) / 3600000000.0 AS hours_late
FROM r WHERE pos > 1
