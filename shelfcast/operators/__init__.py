"""DataFrame -> DataFrame operators of the planning pipeline."""
