"""Readers and writers: explicit schemas, file formats and the tables persisted by jobs."""
