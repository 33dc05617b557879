"""The Data Vault: three hubs, the transaction link and four satellites with full history."""
