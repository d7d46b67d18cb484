"""Reusable DataFrame operators: gate, star builders, rollups, audits, sketches."""
