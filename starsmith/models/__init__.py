"""Statistical models of customers, demand and products, with out-of-time evaluation."""
