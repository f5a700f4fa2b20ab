"""Readers and parsers for job inputs: tables, text files, documents and the source database."""
