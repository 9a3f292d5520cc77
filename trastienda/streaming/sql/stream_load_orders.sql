-- Uses: inserted_orders
SELECT * EXCLUDE (seq) FROM inserted_orders
