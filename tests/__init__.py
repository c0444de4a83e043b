"""Tests for the roadlag library."""
