"""Readers and writers: table folders, raw exports, the request log, batches."""
