"""Scorecards and worklists derived from the audit."""
