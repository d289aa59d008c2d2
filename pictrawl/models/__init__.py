"""Lightweight statistical models used to plan the next collection run."""
