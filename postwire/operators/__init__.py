"""Distributed operators over the landed topic and the producer's records."""
