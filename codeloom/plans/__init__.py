"""Reusable, domain-independent query patterns: staging, skew handling, ordering and graph algorithms."""
