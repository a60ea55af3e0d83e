-- uses: booked_movements
SELECT * FROM booked_movements WHERE article_code IS NOT NULL AND warehouse_code IS NOT NULL
