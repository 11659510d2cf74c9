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
g AS (
    SELECT feed_id, date,
           date - lag(date) OVER (PARTITION BY feed_id ORDER BY date) AS gap,
           CASE WHEN dayofweek(date) IN (0, 6) THEN 1.0 ELSE 0.0 END AS weekend
    FROM merged
),
per AS (
    SELECT feed_id, count(*) AS n_days, avg(weekend) AS weekend_share, median(gap)::DOUBLE AS median_gap_days
    FROM g GROUP BY feed_id
)
SELECT f.feed_id, lower(trim(f.cadence, ' ')) AS cadence, coalesce(per.n_days, 0)::BIGINT AS n_days,
       per.weekend_share, per.median_gap_days,
       CASE WHEN per.median_gap_days IS NULL THEN NULL
            WHEN per.median_gap_days >= 5 THEN 'weekly'
            WHEN per.weekend_share < 0.01 THEN 'weekdays'
            ELSE 'daily' END AS observed_cadence,
       (CASE WHEN per.median_gap_days IS NULL THEN NULL
             WHEN per.median_gap_days >= 5 THEN 'weekly'
             WHEN per.weekend_share < 0.01 THEN 'weekdays'
             ELSE 'daily' END) = lower(trim(f.cadence, ' ')) AS matches
FROM feeds f LEFT JOIN per USING (feed_id)
