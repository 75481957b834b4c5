"""Predict whether a posting is entry-level from its skills, company, role and city."""
