WITH split AS (
    SELECT line_id, received_at, [nullif(field, '') FOR field IN string_split(line_text, '|')] AS f
    FROM order_export_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'order_id|')
),
judged AS (
    SELECT *, CASE
        WHEN len(f) <> 11 THEN 'field_count'
        WHEN list_bool_or([NOT regexp_full_match(id, '[0-9]{1,18}') FOR id IN f[1:3]]) THEN 'bad_id'
        WHEN list_bool_or([
            t < '0001' OR t IS DISTINCT FROM strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            FOR t IN [f[4], f[11]]
        ]) THEN 'bad_timestamp'
        WHEN NOT regexp_full_match(f[9], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN 'bad_amount'
        WHEN greatest(length(f[7]), length(f[8])) > 100 OR greatest(length(f[5]), length(f[6]), length(f[10])) > 50
            THEN 'too_long'
    END AS reject_reason
    FROM split
)
SELECT line_id, f[1]::BIGINT AS order_id, f[2]::BIGINT AS customer_id, f[3]::BIGINT AS store_id,
    f[4]::TIMESTAMP AS order_timestamp, f[5] AS order_status, f[6] AS payment_method, f[7] AS shipping_city,
    f[8] AS shipping_country, f[9]::DECIMAL(12, 2) AS total_order_amount, f[10] AS source_system,
    CASE WHEN reject_reason IS NULL THEN coalesce(f[11]::TIMESTAMP, received_at) END AS ingestion_date, reject_reason
FROM (SELECT * REPLACE (CASE WHEN reject_reason IS NULL THEN f END AS f) FROM judged)
