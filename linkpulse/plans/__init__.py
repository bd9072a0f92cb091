"""Composite jobs: operators chained with the reads and writes at their edges."""
