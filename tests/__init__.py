"""Tests for the marketloom library."""
