SELECT currency, date_trunc('month', sold_at)::DATE AS sale_month,
       sum(if(paymentMethod = 'credit_card', amount, 0))::DOUBLE AS credit_card,
       sum(if(paymentMethod = 'debit_card', amount, 0))::DOUBLE AS debit_card,
       sum(if(paymentMethod = 'online_transfer', amount, 0))::DOUBLE AS online_transfer,
       sum(if(paymentMethod IN ('credit_card', 'debit_card', 'online_transfer'), 0, amount))::DOUBLE AS other_methods,
       sum(amount)::DOUBLE AS total_revenue
FROM stored_sales
WHERE amount IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL
