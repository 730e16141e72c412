"""Agency-wide metrics that may trade exactness for small, bounded-size sketches."""
