"""Analyses composed from the operators: retail cleaning, cohorts, epidemic reports, jobs."""
