"""Staged exports: declared schemas, contract checks, scans and feed layouts."""
