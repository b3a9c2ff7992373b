"""Readers for the daily drops, the operational tables and the warehouse's own tables."""
