"""Reusable DataFrame operators: latest values, skew-safe windows and sweeps."""
