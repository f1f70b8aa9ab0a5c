"""Read inputs, write results and persist intermediate tables in shared storage."""
