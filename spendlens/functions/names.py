"""Parse and normalize placement, package and supplier names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.columns import ColumnOrName

CODE_LENGTH = 6

# Placement naming convention: these fields, joined by underscores.
NAME_FIELDS = (
    "code",
    "brand",
    "campaign_number",
    "channel",
    "supplier",
    "targeting",
    "description",
    "audience",
    "size",
    "tracking",
)


def code_of(name: ColumnOrName) -> Column:
    """Return the first six characters of a name, unnormalized. This is the only join key between plans and feeds."""
    return F.substring(name, 1, CODE_LENGTH)


def split_placement_name(name: ColumnOrName) -> Column:
    """Split a placement name into an array of fields, or return null if it does not have exactly ten."""
    parts = F.split(name, "_")
    return F.when(F.size(parts) == len(NAME_FIELDS), parts)


def get_name_field(parts: ColumnOrName, field: str) -> Column:
    """Extract a field from the array returned by :func:`split_placement_name`."""
    return F.get(parts, NAME_FIELDS.index(field))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def fold_case(text: ColumnOrName) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII characters are unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def plain_form(text: ColumnOrName) -> Column:
    """Strip everything except ASCII letters and digits, and convert to uppercase."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))
