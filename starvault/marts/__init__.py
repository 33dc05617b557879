"""Dimensions and facts over the vault, as DataFrames and as catalog views."""
