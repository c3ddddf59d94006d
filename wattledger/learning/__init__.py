"""Models trained on the readings. Each is fitted before a split date and evaluated against a baseline after it."""
