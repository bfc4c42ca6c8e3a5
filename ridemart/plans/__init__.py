"""Wiring of the operators into builds, runs and jobs."""
