"""Fit many models at once, one per key, from statistics aggregated by key."""
