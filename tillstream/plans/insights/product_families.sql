WITH RECURSIVE linked AS MATERIALIZED (
    SELECT item.productId, other.productId AS neighbour
    FROM basket_items AS item
    JOIN basket_items AS other ON item.basket = other.basket AND item.productId <> other.productId
    GROUP BY item.productId, item.held_in, other.productId, other.held_in
    HAVING count(*) >= 2 AND 20 * count(*) >= item.held_in + other.held_in - count(*)
), reachable AS (
    SELECT DISTINCT productId AS origin, productId FROM basket_items
    UNION
    SELECT origin, neighbour FROM reachable JOIN linked USING (productId)
)
SELECT origin AS productId, min(productId) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM linked WHERE linked.productId = origin) AS links
FROM reachable
GROUP BY origin
