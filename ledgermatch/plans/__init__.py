"""End-to-end batch jobs: read, judge, store, report."""
