"""Declared-schema reads of the catalogue tables and immutable, versioned table writes."""
