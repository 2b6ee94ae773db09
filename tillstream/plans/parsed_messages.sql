-- Each message with its sale, the sale's time on a UTC clock, and its exact amount.
WITH sales AS (
    SELECT topic, "partition", "offset", bool_or(is_object) AS is_object,
           count(*) FILTER (
               counts AND json_type <> 'null' AND name IN ('productPrice', 'productQuantity', 'transactionDate')
           ) AS typed_values,
           max(text) FILTER (counts AND name = 'transactionId') AS transactionId,
           max(text) FILTER (counts AND name = 'productId') AS productId,
           max(text) FILTER (counts AND name = 'productName') AS productName,
           max(text) FILTER (counts AND name = 'productCategory') AS productCategory,
           max(as_price) FILTER (counts AND name = 'productPrice') AS productPrice,
           max(as_quantity) FILTER (counts AND name = 'productQuantity') AS productQuantity,
           max(text) FILTER (counts AND name = 'productBrand') AS productBrand,
           max(text) FILTER (counts AND name = 'currency') AS currency,
           max(text) FILTER (counts AND name = 'customerId') AS customerId,
           max(as_time) FILTER (counts AND name = 'transactionDate') AS transactionDate,
           max(text) FILTER (counts AND name = 'paymentMethod') AS paymentMethod
    FROM payload_members
    GROUP BY ALL
)
SELECT *,
       productPrice * productQuantity AS revenue,
       transactionDate AT TIME ZONE 'UTC' AS sold_at,
       CASE WHEN abs(productPrice) <= 1e9 THEN try_cast(productPrice::VARCHAR AS DECIMAL(24, 2)) END AS price,
       price * productQuantity AS amount,
       CASE WHEN regexp_full_match(coalesce(decode(value, 'replace'), ''), '[ \t\r\n]*') THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN typed_values > list_count([productPrice, productQuantity, epoch(transactionDate)])
            THEN 'wrong_type' END AS defect
FROM topic_messages JOIN sales USING (topic, "partition", "offset")
