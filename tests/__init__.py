"""Tests for the tranchebook library."""
