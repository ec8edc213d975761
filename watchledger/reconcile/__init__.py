"""Reconciliation steps, implemented as DataFrame transformations."""
