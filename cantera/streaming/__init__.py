"""Structured Streaming versions of the ingests and of the daily revenue view."""
