"""Readers and writers: delimited files, JSON records and message topics."""
