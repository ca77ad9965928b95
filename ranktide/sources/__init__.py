"""Readers, writers and schemas for all persisted data."""
