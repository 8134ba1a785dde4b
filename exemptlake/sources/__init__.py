"""Readers for landed JSON, ZIP and XML input, warehouse table storage, and file exports."""
