WITH d AS (SELECT DISTINCT ON (file_id, line_no) feed_id, file_id, line_no FROM quote_lines)
SELECT 'file_without_feed' AS kind, feed_id, file_id, NULL::INTEGER AS line_no
FROM feed_files WHERE feed_id NOT IN (SELECT feed_id FROM feeds WHERE feed_id IS NOT NULL)
UNION ALL
SELECT 'line_without_file', feed_id, file_id, line_no FROM d
WHERE file_id NOT IN (SELECT file_id FROM feed_files WHERE file_id IS NOT NULL)
UNION ALL
SELECT 'line_feed_mismatch', d.feed_id, d.file_id, d.line_no FROM d JOIN feed_files f USING (file_id)
WHERE d.feed_id IS DISTINCT FROM f.feed_id
