"""Readers and writers: raw export lines, ZIP archives, CSV folders and saved metadata."""
