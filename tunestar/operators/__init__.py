"""Reusable relational operators the loads are built from."""
