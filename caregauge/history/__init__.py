"""Longitudinal patient screening history, built from one cleaned row per visit."""
