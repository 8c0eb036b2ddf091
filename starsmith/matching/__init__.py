"""Entity resolution: identify customer ids that belong to the same person."""
