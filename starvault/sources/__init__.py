"""Storage access for export folders, the versioned warehouse and shared scratch space."""
