"""Algorithms shared by multiple jobs."""
