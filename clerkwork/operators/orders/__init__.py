"""Audit order updates using their CDC before and after images."""
