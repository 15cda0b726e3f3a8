"""Restartable streaming jobs for playbook intake and execution, loading, cleaning, scoring and progress tracking."""
