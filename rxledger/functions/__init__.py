"""Shared utilities: exact arithmetic, skew-resistant joins and windows, and scratch storage."""
