"""Output sinks: the store of extracted cells, incrementally updated tables, and CSV reports."""
