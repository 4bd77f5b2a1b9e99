-- Current and deleted product rows.
SELECT * FROM product_master WHERE state IN ('Y', 'D')
