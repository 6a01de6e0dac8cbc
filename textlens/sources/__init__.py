"""Readers and writers for tables, line-delimited text files, wiki dumps and stored results."""
