SELECT topic, "partition", "offset",
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN transactionId IS NULL OR revenue IS NULL THEN 'missing_field'
            WHEN NOT isfinite(productPrice) THEN 'bad_price'
            ELSE 'accepted' END AS outcome,
       transactionId,
       CASE WHEN outcome = 'accepted' THEN revenue END AS revenue
FROM parsed_messages
