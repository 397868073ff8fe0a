"""Data-quality checks. They return their findings as rows and never fail a run."""
