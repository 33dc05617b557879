"""Tests for the corpus operators. All texts, names and credentials in them are synthetic."""
