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
),
typed AS (
    SELECT feed_id, date_load_hour,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day,
           CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(price, ' ') AS DOUBLE) END AS number
    FROM price_history
),
clean AS (
    SELECT feed_id, day AS date, avg(number) AS price, count(*)::BIGINT AS n_rows,
           count(number)::BIGINT AS n_prices, max(date_load_hour) AS date_load_hour
    FROM typed WHERE day IS NOT NULL GROUP BY feed_id, day
),
both_ AS (
    SELECT h.feed_id, h.date, abs(d.price - h.price) AS diff
    FROM clean h JOIN daily d ON d.feed_id = h.feed_id AND d.date = h.date
    WHERE h.price IS NOT NULL
)
SELECT feed_id, count(*)::BIGINT AS n_restated, count(*) FILTER (WHERE diff > 1e-9)::BIGINT AS n_changed,
       coalesce(max(diff) FILTER (WHERE diff > 1e-9), 0.0) AS max_abs_change,
       min(date) AS first_restated, max(date) AS last_restated
FROM both_ GROUP BY feed_id
