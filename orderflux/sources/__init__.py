"""Readers for the topic (Kafka or landed envelope files) and the keyed table."""
