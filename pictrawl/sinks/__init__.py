"""Output writers. They never delete data, and an interrupted write leaves the previous state readable."""
