"""Column functions: Catalyst expressions applied to whole tables, no Python per row."""
