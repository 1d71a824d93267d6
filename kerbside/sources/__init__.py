"""Readers and writers: trip files, the warehouse, databases, zone files, the routing service."""
