"""Column expressions for text, time and volume, shared by all jobs."""
