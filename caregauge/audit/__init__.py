"""The screening audit pipeline, from cohort selection to the published report."""
