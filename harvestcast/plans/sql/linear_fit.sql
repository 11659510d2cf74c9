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
fit AS (
    SELECT feed_id, count(*)::BIGINT AS n_train,
           CASE WHEN var_pop(idx::DOUBLE) > 0 THEN regr_slope(price, idx::DOUBLE) END AS slope,
           CASE WHEN var_pop(idx::DOUBLE) > 0 THEN regr_intercept(price, idx::DOUBLE) END AS intercept,
           CASE WHEN var_pop(idx::DOUBLE) > 0 AND var_pop(price) > 0 THEN regr_r2(price, idx::DOUBLE) END AS r2_train
    FROM prepared WHERE split = 'train' AND price IS NOT NULL GROUP BY feed_id
),
test_pred AS (
    SELECT p.feed_id, p.date, p.idx, p.price, f.intercept + f.slope * p.idx AS prediction
    FROM prepared p JOIN fit f USING (feed_id)
    WHERE p.split = 'test' AND p.price IS NOT NULL AND f.slope IS NOT NULL
),
train_err AS (
    SELECT p.feed_id, count(*)::BIGINT AS n,
           avg(abs(p.price - (f.intercept + f.slope * p.idx))) AS mae,
           avg((p.price - (f.intercept + f.slope * p.idx)) ^ 2) AS mse
    FROM prepared p JOIN fit f USING (feed_id)
    WHERE p.split = 'train' AND p.price IS NOT NULL AND f.slope IS NOT NULL
    GROUP BY p.feed_id
)
SELECT * FROM fit
