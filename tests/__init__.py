"""Tests for the tenorlake library."""
