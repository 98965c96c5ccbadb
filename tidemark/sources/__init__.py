"""Readers and writers: Parquet tables with declared schemas, CSV and other text exports, Excel sheets,
image folders, stacked yearly files and catalog tables."""
