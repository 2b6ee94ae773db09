WITH versions AS (
    SELECT *, transactionId AS target, true AS present FROM stored_sales WHERE is_latest
    UNION ALL BY NAME
    SELECT *, if(value IS NULL, decode(key, 'replace'), transactionId) AS target, value IS NOT NULL AS present
    FROM parsed_messages
    WHERE target IS NOT NULL
), compared AS (
    SELECT *, lag(present, 1, false) OVER turn AS was_present, lag(revenue) OVER turn AS old_revenue,
           concat_ws(',',
               if(productId IS DISTINCT FROM lag(productId) OVER turn, 'productId', NULL),
               if(productName IS DISTINCT FROM lag(productName) OVER turn, 'productName', NULL),
               if(productCategory IS DISTINCT FROM lag(productCategory) OVER turn, 'productCategory', NULL),
               if(productPrice IS DISTINCT FROM lag(productPrice) OVER turn, 'productPrice', NULL),
               if(productQuantity IS DISTINCT FROM lag(productQuantity) OVER turn, 'productQuantity', NULL),
               if(productBrand IS DISTINCT FROM lag(productBrand) OVER turn, 'productBrand', NULL),
               if(currency IS DISTINCT FROM lag(currency) OVER turn, 'currency', NULL),
               if(customerId IS DISTINCT FROM lag(customerId) OVER turn, 'customerId', NULL),
               if(transactionDate IS DISTINCT FROM lag(transactionDate) OVER turn, 'transactionDate', NULL),
               if(paymentMethod IS DISTINCT FROM lag(paymentMethod) OVER turn, 'paymentMethod', NULL)
           ) AS differing
    FROM versions
    WINDOW turn AS (PARTITION BY target ORDER BY "timestamp" NULLS FIRST, topic, "partition", "offset")
)
SELECT topic, "partition", "offset", "timestamp" AS changed_at, target AS transactionId,
       row_number() OVER (PARTITION BY target ORDER BY "timestamp", topic, "partition", "offset") AS change_number,
       CASE WHEN NOT was_present THEN 'insert' WHEN NOT present THEN 'delete' ELSE 'update' END AS change_type,
       if(was_present AND present, differing, NULL) AS changed_fields, old_revenue, revenue AS new_revenue
FROM compared
WHERE "offset" IS NOT NULL AND (present <> was_present OR differing <> '')
