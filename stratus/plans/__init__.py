"""Whole jobs: compositions of operators with their readers and writers."""
