"""Readers for uploads and raw files, and writers for folders and tables."""
