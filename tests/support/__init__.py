"""Test utilities: data builders, comparison helpers and pure-Python reference implementations of the jobs."""
