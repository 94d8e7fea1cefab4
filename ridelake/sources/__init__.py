"""Readers for the input tables, raw text lines, message feeds, streams and JDBC."""
