"""Readers and writers: typed tables, text lines, payloads, CSV day folders and JDBC."""
