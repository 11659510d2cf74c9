WITH valid AS (
    SELECT q.feed_id, q.file_id, q.line_no,
           try_strptime(q.date, '%Y-%m-%d')::DATE AS date,
           CAST(trim(q.value, ' ') AS DOUBLE) AS price
    FROM (SELECT DISTINCT ON (file_id, line_no) * FROM quote_lines) q
    WHERE regexp_full_match(q.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(q.date, '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(trim(q.value, ' '), '-?[0-9]+(\.[0-9]+)?')
),
j AS (SELECT v.*, f.delivered_at FROM valid v LEFT JOIN feed_files f USING (file_id)),
g AS (
    SELECT feed_id, date, count(DISTINCT price)::BIGINT AS n_values, count(DISTINCT file_id)::BIGINT AS n_files,
           arg_min(price, (delivered_at IS NULL, delivered_at, file_id, line_no)) AS first_price,
           max(price) - min(price) AS max_abs_change
    FROM j GROUP BY feed_id, date
),
cur AS (
    SELECT feed_id, date, price AS current_price FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_id, date ORDER BY delivered_at DESC NULLS LAST, file_id DESC, line_no DESC) AS rk FROM j
    ) WHERE rk = 1
)
SELECT g.feed_id, g.date, n_values, n_files, first_price, current_price, max_abs_change
FROM g JOIN cur USING (feed_id, date) WHERE n_values >= 2
