"""Readers with declared schemas and decoders for raw input."""
