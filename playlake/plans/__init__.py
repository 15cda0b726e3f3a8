"""Playbook ingestion, validation, querying and execution."""
