"""Readers and writers: raw delivery lines, stored tables and document sets."""
