"""Loads that consume their source as a stream of micro-batches."""
