WITH sales AS (
    SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS publish_day FROM parsed_messages
    UNION ALL BY NAME
    SELECT * FROM stored_transactions
), cells AS (
    SELECT publish_day,
           unnest(['productId', 'productCategory', 'productBrand', 'currency', 'paymentMethod', 'productPrice',
                   'productQuantity']) AS field_name,
           unnest([productId, productCategory, productBrand, currency, paymentMethod, NULL, NULL]) AS word,
           unnest([NULL, NULL, NULL, NULL, NULL, if(isfinite(productPrice), productPrice, NULL), productQuantity])
               AS number
    FROM sales
), sides AS (
    SELECT days.publish_day, field_name, word, number, word IS NULL AND number IS NULL AS missing,
           count(cells.publish_day) AS own, count(*) - own AS history
    FROM (SELECT DISTINCT publish_day FROM sales WHERE publish_day IS NOT NULL) AS days
    JOIN cells ON cells.publish_day IS NULL OR cells.publish_day = days.publish_day
    GROUP BY 1, 2, 3, 4
), gaps AS (
    SELECT *, sum(own) OVER alike * sum(history) OVER alike AS whole,
           own * sum(history) OVER alike - history * sum(own) OVER alike AS gap
    FROM sides
    WINDOW alike AS (PARTITION BY publish_day, field_name, missing)
), running AS (
    SELECT *, sum(gap) OVER (PARTITION BY publish_day, field_name, missing ORDER BY number) AS gap_so_far FROM gaps
)
SELECT publish_day, field_name, sum(if(missing, own, 0)) / sum(own) AS missing_share,
       sum(if(missing, history, 0)) / nullif(sum(history), 0) AS stored_missing_share,
       if(count(number) > 0, max(abs(gap_so_far)), sum(abs(gap)) / 2)
           / nullif(max(whole) FILTER (NOT missing), 0) AS distance
FROM running
GROUP BY 1, 2
