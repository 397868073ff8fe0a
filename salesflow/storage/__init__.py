"""Storage utilities for persisting data between job steps and across runs."""
