"""Readers.  Each takes its location and options as arguments."""
