"""DataFrame-level operators shared by the jobs."""
