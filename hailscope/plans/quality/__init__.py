"""Profiles and audits of the input files."""
