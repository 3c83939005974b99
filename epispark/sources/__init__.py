"""Readers and writers: bulletin files, archives, stored pages and responses, sinks."""
