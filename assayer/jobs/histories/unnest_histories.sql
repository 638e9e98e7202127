SELECT history_id, coalesce(element_no, 0) AS element_no, element.user_id, element.product,
       element.expire_time_after_purchase, element.transaction_id, element.created_at
FROM purchase_history
LEFT JOIN (
    SELECT history_id, generate_subscripts(purchases, 1) AS element_no, unnest(purchases) AS element
    FROM purchase_history
) USING (history_id)
