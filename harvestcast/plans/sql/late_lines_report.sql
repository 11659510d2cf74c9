WITH valid AS (
    SELECT q.feed_id, q.file_id, q.line_no,
           try_strptime(q.date, '%Y-%m-%d')::DATE AS date,
           CAST(trim(q.value, ' ') AS DOUBLE) AS price
    FROM quote_lines q
    WHERE regexp_full_match(q.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(q.date, '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(trim(q.value, ' '), '-?[0-9]+(\.[0-9]+)?')
),
j AS (SELECT v.feed_id, v.date, v.file_id, f.delivered_at FROM valid v JOIN feed_files f USING (file_id)),
firsts AS (
    SELECT feed_id, date, delivered_at AS first_delivered_at, file_id AS first_file_id FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id, date ORDER BY delivered_at, file_id) AS rk FROM j
    ) WHERE rk = 1
),
w AS (
    SELECT *, min(first_delivered_at) OVER (PARTITION BY feed_id ORDER BY date DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS later_min
    FROM firsts
)
SELECT feed_id, date, first_delivered_at, first_file_id,
       ((first_delivered_at AT TIME ZONE 'UTC')::DATE - date)::INTEGER AS days_late
FROM w WHERE first_delivered_at > later_min
