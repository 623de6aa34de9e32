"""Tests for the sitegauge library."""
