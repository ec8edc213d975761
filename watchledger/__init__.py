"""Reconcile media server watch logs against an authoritative tracker using Spark.

Servers record *views* and the tracker records *plays*. Each run pairs them one-to-one in a
permanent *ledger*, backfills missing views, corrects timestamps and deletes unmatched views.
"""

__version__ = "0.1.0"
