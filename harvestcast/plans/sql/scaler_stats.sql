WITH typed AS (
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
prepared AS (
    SELECT feed_id, date,
           row_number() OVER (PARTITION BY feed_id ORDER BY date)::BIGINT AS idx, price,
           CASE WHEN (('0x' || substr(md5('1234|' || feed_id::VARCHAR || '|' || strftime(date, '%Y-%m-%d')), 1, 8))::BIGINT % 10000) >= 8000
                THEN 'test' ELSE 'train' END AS split
    FROM clean
),
stats AS (
    SELECT feed_id, count(*)::BIGINT AS n_train, avg(idx::DOUBLE) AS x_mean,
           CASE WHEN stddev_pop(idx::DOUBLE) > 0 THEN stddev_pop(idx::DOUBLE) ELSE 1.0 END AS x_scale,
           avg(price) AS y_mean,
           CASE WHEN stddev_pop(price) > 0 THEN stddev_pop(price) ELSE 1.0 END AS y_scale
    FROM prepared WHERE split = 'train' AND price IS NOT NULL GROUP BY feed_id
)
SELECT * FROM stats
