"""Data cleaning, schema enforcement and relational operators shared across jobs."""
