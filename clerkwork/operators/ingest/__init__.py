"""Select dated files for ingestion and track loads in the ledger."""
