-- The long export read back equals the stored rows.
SELECT load_id, price_date, product, price FROM loaded_history
