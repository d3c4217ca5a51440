"""Storage layer: the raw area, the catalog, the ledger and derived tables."""
