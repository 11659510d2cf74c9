WITH valid AS (
    SELECT q.feed_id, q.file_id, q.line_no,
           try_strptime(q.date, '%Y-%m-%d')::DATE AS date,
           CAST(trim(q.value, ' ') AS DOUBLE) AS price
    FROM quote_lines q
    WHERE regexp_full_match(q.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(q.date, '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(trim(q.value, ' '), '-?[0-9]+(\.[0-9]+)?')
),
ranked AS (
    SELECT v.*, f.delivered_at,
           row_number() OVER (PARTITION BY v.feed_id, v.date
                              ORDER BY f.delivered_at DESC NULLS LAST, v.file_id DESC, v.line_no DESC) AS rk,
           count(DISTINCT v.file_id) OVER (PARTITION BY v.feed_id, v.date) AS n_files
    FROM valid v LEFT JOIN feed_files f USING (file_id)
),
daily AS (
    SELECT feed_id, date, price, file_id, delivered_at, n_files::BIGINT AS n_files
    FROM ranked WHERE rk = 1
)
SELECT * FROM daily
