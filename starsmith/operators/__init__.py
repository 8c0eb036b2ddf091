"""DataFrame operations that preserve parallelism under key skew."""
