"""Shared test helpers: result comparison, edge-case input tables, and pure-Python reference implementations."""
