"""Readers for the payment log, the typed landing, the output topics and the partition list."""
