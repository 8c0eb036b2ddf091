"""Incrementally update stored tables from nightly changes, without a full reload."""
