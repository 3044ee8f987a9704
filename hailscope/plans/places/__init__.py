"""Demand by zone and borough."""
