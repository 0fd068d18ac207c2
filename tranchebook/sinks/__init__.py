"""Idempotent writers for job output."""
