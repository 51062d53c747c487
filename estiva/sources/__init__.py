"""Data sources: lake tables, folders of files, catalogs and web services."""
