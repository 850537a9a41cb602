"""Models trained on visits, problems and comments."""
