"""Readers and writers: vendor exports, prepared quote tables, the quote topic, model storage."""
