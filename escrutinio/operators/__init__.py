"""Reusable DataFrame steps: roll-ups, ids, first-row-per-key, closures, rule counts."""
