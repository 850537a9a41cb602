"""Identity resolution across patient IDs and medical record numbers (MRNs)."""
