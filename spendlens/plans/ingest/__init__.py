"""Load raw files into typed tables and validate incoming data before it is used for billing."""
