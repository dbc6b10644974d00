WITH spend AS (
    SELECT min(order_timestamp::DATE) AS first_day, sum(total_order_amount) AS later,
        sum(total_order_amount) FILTER (order_timestamp::DATE <= DATE '2024-06-30') AS earlier
    FROM orders_raw
    WHERE customer_id IS NOT NULL AND order_timestamp::DATE <= DATE '2025-06-30'
    GROUP BY customer_id
)
SELECT
    CASE WHEN first_day > DATE '2024-06-30' THEN 'New'
        WHEN earlier >= 10000 THEN 'High-Value' WHEN earlier BETWEEN 2500 AND 9999 THEN 'Medium-Value'
        WHEN earlier < 2500 THEN 'Low-Value' ELSE 'Unknown' END AS from_segment,
    CASE WHEN later >= 10000 THEN 'High-Value' WHEN later BETWEEN 2500 AND 9999 THEN 'Medium-Value'
        WHEN later < 2500 THEN 'Low-Value' ELSE 'Unknown' END AS to_segment,
    count(*) AS customers, sum(coalesce(later, 0) - coalesce(earlier, 0)) AS spend_added
FROM spend
GROUP BY ALL
