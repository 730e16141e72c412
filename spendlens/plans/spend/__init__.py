"""Jobs that compute weekly spend per supplier and publish it as report files."""
