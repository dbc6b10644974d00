WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM (SELECT customer_id, email FROM customers_raw UNION ALL SELECT customer_id, email FROM customer_extracts)
    WHERE customer_id IS NOT NULL
),
linked AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM held AS a JOIN held AS b USING (address)
    WHERE contains(address, '@')
),
reached (customer_id, relative) AS (
    SELECT DISTINCT customer_id, customer_id FROM held
    UNION
    SELECT customer_id, other FROM reached JOIN linked ON one = relative
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(relative) AS cluster_id FROM reached GROUP BY ALL)
