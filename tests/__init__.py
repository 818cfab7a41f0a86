"""Tests for the daybreak library."""
