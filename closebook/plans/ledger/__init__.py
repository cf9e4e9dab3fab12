"""Management ledger aggregations and the staging table they feed."""
