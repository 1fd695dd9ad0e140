"""Audit and analysis reports that support a release."""
