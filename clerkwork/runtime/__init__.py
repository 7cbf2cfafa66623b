"""Cluster runtime utilities: shared folders, scratch space, locks and Python tasks."""
