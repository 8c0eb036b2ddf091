"""Data quality: checks that return the offending rows, profiles, and the suites that run them."""
