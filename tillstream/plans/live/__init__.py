"""Tables maintained incrementally by streaming queries."""
