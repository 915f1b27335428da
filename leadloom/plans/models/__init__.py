"""Models trained on leads and their web activity."""
