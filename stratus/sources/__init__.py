"""Readers and writers at the edges of the jobs: stored tables, the forecast service, JDBC."""
