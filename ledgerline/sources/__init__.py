"""Readers for the export and the stored shop tables, and the versioned table store."""
