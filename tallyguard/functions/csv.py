"""Parse CSV lines into arrays of fields.

Spark's CSV reader maps fields to a single schema by position. The feeds reorder, add and drop
columns between files, so lines are split here and mapped by name using each file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyguard.functions.text import clean_header_name

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent
# backtracking on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas in double quotes are not delimiters."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside it."""
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    unquoted = F.replace(field.substr(F.lit(2), length - 2), F.lit('""'), F.lit('"'))
    return F.when(is_quoted, unquoted).otherwise(field)


def parse_header_names(header: Column) -> Column:
    """Parse a header line into normalized column names, preserving their order."""
    return F.transform(
        split_fields(header), lambda field: clean_header_name(unquote(field))
    )
