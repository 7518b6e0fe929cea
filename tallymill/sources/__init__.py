"""Readers and writers for corpora, text exports, job output and stored tables."""
