"""Readers and writers for input tables, raw text files, report files and stored tables."""
