"""Data quality reports for the exports and the vault."""
