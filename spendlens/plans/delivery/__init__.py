"""Delivery reports built from the ad server and verification feeds."""
