"""Data sources: tables, folders, object stores, file feeds, ledgers and quote providers."""
