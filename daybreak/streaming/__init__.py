"""Structured Streaming jobs for the live bar feed and trade ticks."""
