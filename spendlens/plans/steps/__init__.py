"""Individual report transformations, exposed as jobs for debugging.

Use these to inspect intermediate results when a figure looks wrong: how a date was parsed, which
week it was assigned to, what a line was joined to and which rule priced it. They call the same
functions as the reports and run on the full tables.
"""
