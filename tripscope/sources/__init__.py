"""Readers and writers: declared-schema table reads, validated loads, publishing."""
