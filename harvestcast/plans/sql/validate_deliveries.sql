WITH d AS (SELECT DISTINCT ON (file_id, line_no) * FROM quote_lines),
m AS (
    SELECT file_id, count(*) AS landed,
           count(*) FILTER (WHERE coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
                            AND coalesce(regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?'), false)) AS valid
    FROM d GROUP BY file_id
),
h AS (SELECT file_id, string_split(regexp_replace(header, '^\x{FEFF}', ''), ',') AS parts FROM feed_files)
SELECT f.file_id, f.feed_id,
       coalesce(len(h.parts) = 2 AND lower(trim(h.parts[1], ' ')) = 'date' AND lower(trim(h.parts[2], ' ')) = 'value', false) AS header_ok,
       f.declared_lines,
       coalesce(m.landed, 0)::BIGINT AS landed_lines,
       coalesce(f.declared_lines IS NOT NULL AND coalesce(m.landed, 0) < f.declared_lines, false) AS short,
       coalesce(m.valid, 0)::BIGINT AS valid_lines,
       (coalesce(m.landed, 0) - coalesce(m.valid, 0))::BIGINT AS invalid_lines
FROM feed_files f LEFT JOIN m USING (file_id) JOIN h USING (file_id)
