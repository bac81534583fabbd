"""Readers for source tables, configuration files, municipality lists and store files."""
