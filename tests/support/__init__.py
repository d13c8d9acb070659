"""Test helpers: synthetic tables and files, and pure-Python reference implementations of the jobs."""
