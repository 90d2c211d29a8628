"""Readers: stored tables, landed JSON lines, CSV text and Kafka records."""
