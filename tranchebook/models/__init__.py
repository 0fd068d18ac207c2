"""Models trained on security attributes and trades."""
