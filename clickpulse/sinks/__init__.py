"""Renderers and writers for keyed topics, dead letters, archives and history tables."""
