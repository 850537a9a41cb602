"""Pipelines that persist their results: one-off, staged, monthly and weekly audits, and the reporting tables."""
