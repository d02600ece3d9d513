"""Tables that are updated incrementally as new rows arrive."""
