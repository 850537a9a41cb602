"""Audit distress screening across outpatient visits with Spark."""

from caregauge.period import Period
from caregauge.policy import Policy
from caregauge.sources.tables import Site, SourceError

__all__ = ["Period", "Policy", "Site", "SourceError"]
