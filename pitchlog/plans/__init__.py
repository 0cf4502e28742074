"""Multi-step jobs that modify stored tables."""
