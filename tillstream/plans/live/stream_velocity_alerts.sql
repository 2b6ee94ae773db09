SELECT DISTINCT customerId, transactionDate AS alert_time,
       count(*) OVER (
           PARTITION BY customerId ORDER BY epoch_us(transactionDate) RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW
       ) AS recent_sales
FROM (SELECT DISTINCT customerId, transactionId, transactionDate FROM parsed_messages)
WHERE customerId IS NOT NULL AND transactionId IS NOT NULL AND transactionDate IS NOT NULL
QUALIFY recent_sales >= 5
