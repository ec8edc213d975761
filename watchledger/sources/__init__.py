"""Readers and writers: table directories, the store, landed pages, text dumps and databases."""
