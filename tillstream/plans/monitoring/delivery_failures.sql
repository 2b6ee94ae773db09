WITH receipts AS (
    SELECT *, date_trunc('hour', reported_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           count(error) OVER (PARTITION BY topic, hour_start, error) AS alike
    FROM (SELECT DISTINCT * FROM delivery_receipts)
)
SELECT topic, hour_start, count(*) AS attempts, count(error) AS failures, count(error) / count(*) AS failure_rate,
       first(error ORDER BY alike DESC, error) AS top_error
FROM receipts
GROUP BY ALL
