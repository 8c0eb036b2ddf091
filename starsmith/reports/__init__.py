"""Business reports on the star schema and on the cleansed order lines."""
