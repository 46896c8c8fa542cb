"""Composite dataflows: ingest to bronze, bronze to silver, gold, validation, the nightly run."""
