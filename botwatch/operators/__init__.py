"""Windowing, features, rules, ranking and blocklist operators."""
