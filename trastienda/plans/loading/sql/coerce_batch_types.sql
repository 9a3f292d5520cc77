-- Uses: typed_orders
SELECT * EXCLUDE (is_valid) FROM typed_orders
