"""Read-only reports on the progress of a collection run."""
