"""Replay-safe writers of the stored layers and tables."""
