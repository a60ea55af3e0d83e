"""Stock reports derived from movements: balances, valuation, aging and lots.

All window functions run over movements pre-aggregated by day, so the number of calendar days bounds the partition
size even when the data is heavily skewed toward one article.
"""
