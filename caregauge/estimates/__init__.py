"""Approximate analytics using sketches and sampling."""
