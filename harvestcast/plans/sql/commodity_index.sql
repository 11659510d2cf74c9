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
merged AS (
    SELECT coalesce(d.feed_id, h.feed_id) AS feed_id, coalesce(d.date, h.date) AS date,
           coalesce(d.price, h.price) AS price,
           CASE WHEN d.price IS NOT NULL THEN 'delivery' ELSE 'history' END AS source
    FROM (SELECT feed_id, date, price FROM clean WHERE price IS NOT NULL) h
    FULL JOIN daily d ON d.feed_id = h.feed_id AND d.date = h.date
),
used AS (
    SELECT m.feed_id, lower(trim(f.commodity, ' ')) AS commodity, m.date, m.price
    FROM merged m JOIN feeds f USING (feed_id)
    WHERE f.quote_type <> 'basis' AND m.price > 0
),
bounds AS (
    SELECT feed_id, commodity, min(date) AS lo, max(date) AS hi FROM used GROUP BY feed_id, commodity
),
grid AS (
    SELECT feed_id, commodity, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM bounds
),
carried AS (
    SELECT g.feed_id, g.commodity, g.date, u.price
    FROM grid g ASOF JOIN used u ON g.feed_id = u.feed_id AND g.date >= u.date
),
moves AS (
    SELECT a.commodity, a.date, count(*)::BIGINT AS n_feeds, avg(ln(a.price / b.price)) AS move
    FROM carried a JOIN carried b ON a.feed_id = b.feed_id AND b.date = a.date - 1
    GROUP BY a.commodity, a.date
),
days AS (
    SELECT commodity, unnest(generate_series(min(lo), max(hi), INTERVAL 1 DAY))::DATE AS date FROM bounds GROUP BY commodity
)
SELECT commodity, date, coalesce(n_feeds, 0) AS n_feeds,
       100 * exp(coalesce(sum(move) OVER (PARTITION BY commodity ORDER BY date), 0)) AS index
FROM days LEFT JOIN moves USING (commodity, date)
