"""Data quality audits: table constraints, delivered files and star schema reconciliation."""
