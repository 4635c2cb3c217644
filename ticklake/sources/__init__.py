"""Readers of landing tables, stored layers and topic streams."""
