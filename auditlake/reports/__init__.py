"""Analytical reports over the stored logs, with one function per report."""
