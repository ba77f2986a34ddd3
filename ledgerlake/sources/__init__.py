"""Readers and writers: landed files, audited (versioned) tables, sinks and stored marks."""
