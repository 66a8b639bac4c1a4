-- One row for each code of each current order.
SELECT order_id, unnest($promotion_codes) AS code FROM $current_orders
