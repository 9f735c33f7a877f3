"""Analytical reports and models beyond the standard marts."""
