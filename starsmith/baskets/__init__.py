"""Market basket analysis: frequent pairs, frequent itemsets and product centrality."""
