"""Readers and writers: store tables, landed feeds and CSV exports."""
