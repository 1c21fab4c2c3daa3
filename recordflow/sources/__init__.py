"""Readers of raw record files and writers of report files."""
