WITH t AS (
    SELECT feed_id, date, price,
           CASE WHEN regexp_full_match(trim(price, ' '), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(price, ' ') AS DOUBLE) END AS number
    FROM price_history
)
SELECT feed_id, date, count(*)::BIGINT AS n_rows,
       (count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_distinct_prices,
       coalesce(min(number) < max(number), false) AS conflicting
FROM t GROUP BY feed_id, date HAVING count(*) > 1
