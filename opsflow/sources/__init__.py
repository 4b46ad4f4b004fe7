"""Readers and writers: typed table scans, delimited files, JSON documents, text lines and the versioned store."""
