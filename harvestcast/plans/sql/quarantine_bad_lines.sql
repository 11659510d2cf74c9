WITH d AS (SELECT DISTINCT ON (file_id, line_no) * FROM quote_lines)
SELECT feed_id, file_id, line_no, date, value,
       CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
            THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM d
WHERE NOT (coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
           AND coalesce(regexp_full_match(trim(value, ' '), '-?[0-9]+(\.[0-9]+)?'), false))
