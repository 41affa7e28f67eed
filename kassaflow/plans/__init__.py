"""Composite jobs: the incremental load and the views that explain what it did."""
