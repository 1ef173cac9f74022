"""Readers: landed tables, Kafka topics, line streams, inline rows and generators."""
