"""Readers: stored tables, the message topic (Kafka or a file log), HTTP fetches, the CSV archive."""
