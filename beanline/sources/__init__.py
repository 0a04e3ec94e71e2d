"""Readers and writers: raw tables, files, JDBC, the catalog and binary records."""
