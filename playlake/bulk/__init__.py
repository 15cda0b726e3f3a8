"""Bulk execution of all stored playbooks, using a few Spark jobs in total instead of a few per playbook."""
