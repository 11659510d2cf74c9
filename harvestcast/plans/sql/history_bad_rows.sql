WITH t AS (
    SELECT feed_id, date, price,
           coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) AS date_ok,
           coalesce(regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?'), false) AS price_ok
    FROM price_history
)
SELECT feed_id, date, price, CASE WHEN NOT date_ok THEN 'bad_date' ELSE 'bad_price' END AS reason,
       count(*)::BIGINT AS n_rows
FROM t WHERE NOT (date_ok AND price_ok)
GROUP BY feed_id, date, price, date_ok
