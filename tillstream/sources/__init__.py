"""Readers and writers: line exports, document folders, topics and the store."""
