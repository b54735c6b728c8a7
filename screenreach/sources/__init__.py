"""Readers for the programme's inputs, and writers for its tables and lists."""
