"""Readers and writers: landed CSV feed files, staged CSV output, stored Parquet tables."""
