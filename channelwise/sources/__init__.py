"""Readers and writers: declared schemas, ERP files, portal exports and stored tables."""
