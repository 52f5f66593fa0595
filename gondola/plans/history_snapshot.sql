-- One copy of the stored rows under snapshot date 2025-01-24.
SELECT DATE '2025-01-24' AS snapshot_date, load_id, price_date, product, price FROM loaded_history
