"""Plans for the field sensors."""
