"""Test helpers: small input tables, row comparison and brute-force reference implementations of the jobs."""
