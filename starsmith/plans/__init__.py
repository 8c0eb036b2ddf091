"""Transformations for each warehouse layer, and the load jobs that run and persist them."""
