"""The counting stream and the views over what it writes."""
