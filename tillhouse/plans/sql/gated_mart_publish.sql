WITH counted AS (
    SELECT count(*) AS all_rows, count(*) FILTER (total_order_amount < 0) AS negative,
        sum(total_order_amount) FILTER (total_order_amount >= 0) AS clean_sales
    FROM orders_raw
)
SELECT 1::BIGINT AS attempt, all_rows AS candidate_rows, 0::BIGINT AS quarantined_rows, negative AS failing_rows,
    negative = 0 AS published, CASE WHEN negative = 0 THEN clean_sales END AS visible_sales
FROM counted
UNION ALL
SELECT 2, all_rows - negative, negative, 0, true, clean_sales FROM counted
