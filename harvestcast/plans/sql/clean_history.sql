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
)
SELECT * FROM clean
