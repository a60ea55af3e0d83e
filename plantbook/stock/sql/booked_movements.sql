-- uses: described_movements
SELECT * FROM described_movements WHERE booked <= DATE '2025-11-30'
