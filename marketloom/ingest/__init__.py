"""Validate CSV deliveries and load them into typed tables."""
