"""Analysis of patient-reported problems: co-occurrence and changes over time."""
