"""Readers for the crash table and the stored trip, geocoder and router tables."""
