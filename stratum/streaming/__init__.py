"""Structured Streaming jobs that keep the product dimensions, the desk marts and the employee
load current; ``batches`` holds the restart-safe micro-batch plumbing they share."""
