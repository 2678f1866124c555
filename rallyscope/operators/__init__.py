"""Reusable relational steps over serve tables."""
