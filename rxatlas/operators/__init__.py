"""Reusable DataFrame steps: ranking within groups, group and grand totals, serial ids, statistics."""
