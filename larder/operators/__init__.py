"""Reusable DataFrame operators: dedup, lookups, rules, conformance, graphs."""
