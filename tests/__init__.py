"""Tests for the screenreach library."""
