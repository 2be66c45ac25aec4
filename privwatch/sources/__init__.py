"""Typed reads of the audit tables: declared schemas, scans and the table bundle."""
