"""Reusable DataFrame operators for building jobs."""
