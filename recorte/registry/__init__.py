"""Analyses of the company registry, which is published as administrative snapshots at irregular intervals.

A snapshot may contain duplicate keys with conflicting values, and the data is skewed: one chain may own a third of the
establishments. Each analysis therefore first deduplicates or aggregates to its own grain using a documented rule.
"""
