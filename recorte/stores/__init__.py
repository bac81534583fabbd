"""Maintenance jobs that run across a fleet of stores.

A fleet is described by three tables: each store's settings (`acervos`), its files and their contents (`arquivos`), and
the lines of its CSV manifest (`manifesto`). Each store keeps one file per cell, named after its batch and period.
The `gathering` module builds these tables from stores on disk.
"""
