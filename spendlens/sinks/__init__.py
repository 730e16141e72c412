"""Writers for tables, CSV reports and workbooks.

Each job writes datasets with fixed names under its own folder. Previous output is replaced using Spark's
overwrite mode, one dataset at a time; nothing else in the output folder is modified.
"""
