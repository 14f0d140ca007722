"""Test data builders and single-process reference implementations of the library's algorithms."""
