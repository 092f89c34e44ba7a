"""Readers and writers. All reads use explicit schemas, so names are never inferred as numbers."""
