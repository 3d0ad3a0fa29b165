"""DataFrame-to-DataFrame operators of the heat monitoring jobs."""
