"""Test data builders, reference implementations of the jobs, and result comparison helpers."""
