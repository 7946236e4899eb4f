"""Readers: catalog tables, files, document collections, JDBC and raw drops.

Every reader takes the caller's session and an optional inclusive time window
(see :func:`strata.operators.window.filter_window`), applied right on the scan
so that the source can prune with it.
"""
