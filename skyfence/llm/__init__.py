"""Operators for preparing large text corpora: de-duplication, filtering, redaction, tokenising and archives."""
