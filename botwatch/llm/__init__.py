"""Operators for preparing text corpora: de-duplication, filtering, scoring, mixing, packing and archives."""
