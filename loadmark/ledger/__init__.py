"""The ETL run ledger, with monitoring and lineage reports built on it."""
