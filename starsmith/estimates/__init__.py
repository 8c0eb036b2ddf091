"""Approximate aggregations using fixed-size sketches, which avoid shuffling every key."""
