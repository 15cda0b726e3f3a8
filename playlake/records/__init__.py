"""The log of each analysis's outputs, and the reports built on it."""
