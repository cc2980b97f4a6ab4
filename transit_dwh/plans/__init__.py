"""Composite jobs: the warehouse model over a folder of raw extracts, the batch load and reports."""
