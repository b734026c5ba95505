"""Incremental jobs over invoice export files as they arrive."""
