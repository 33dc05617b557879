"""Models trained on the vault's sales data."""
