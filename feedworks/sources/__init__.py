"""Readers and writers: raw tables, broker messages, landed API responses, lake copies."""
