"""Exposure, activity, rating and trading analyses over the report inputs."""
