SELECT item.productId,
       row_number() OVER (PARTITION BY item.productId ORDER BY count(*) DESC, other.productId)::INTEGER
           AS companion_rank,
       other.productId AS companion_id, count(*) AS shared_baskets, count(*) / item.held_in AS confidence,
       confidence / (other.held_in / item.all_baskets) AS lift
FROM basket_items AS item JOIN basket_items AS other ON item.basket = other.basket AND item.productId <> other.productId
GROUP BY item.productId, item.held_in, item.all_baskets, other.productId, other.held_in
QUALIFY companion_rank <= 5
