"""Pack purchase analysis: baskets, frequent itemsets and trends over time."""
