"""DataFrame-to-DataFrame operators of the pitch jobs."""
