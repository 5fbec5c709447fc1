"""Structured Streaming loads over day files arriving in a folder."""
