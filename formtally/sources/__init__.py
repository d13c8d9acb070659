"""Readers and writers: Parquet tables, folder trees, workbooks, CSV files, PDFs and relational databases."""
