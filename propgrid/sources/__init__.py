"""Readers and writers: Parquet tables, CSV reports, WKB and GeoJSON polygon layers."""
