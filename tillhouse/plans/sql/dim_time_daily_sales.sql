WITH calendar AS (
    SELECT range::DATE AS date_id, year(range) AS year, quarter(range) AS quarter
    FROM range(DATE '2025-06-30' - 4999, DATE '2025-07-01', INTERVAL 1 DAY)
)
SELECT calendar.*, month(date_id) AS month, day(date_id) AS day, dayname(date_id) AS day_of_week,
    count(DISTINCT order_id) AS order_count, coalesce(sum(total_order_amount), 0) AS revenue
FROM calendar LEFT JOIN orders_raw ON date_id = order_timestamp::DATE
GROUP BY ALL
