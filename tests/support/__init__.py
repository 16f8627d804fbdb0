"""Test helpers and plain Python reference implementations of the jobs."""
