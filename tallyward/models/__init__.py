"""Models trained on the stored visits."""
