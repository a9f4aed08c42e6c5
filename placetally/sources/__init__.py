"""Readers and writers for the landing zone, catalogs, history, ledger, warehouse and count service."""
