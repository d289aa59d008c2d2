"""Parse CSV text stored in a column. Spark's built-in reader only accepts paths and does not number records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers match fields of any length without backtracking.
_FIELD_PATTERN = r'(?:"[^"]*+"?+)*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def csv_records(text: Column) -> Column:
    """Split CSV text into raw records in file order. Quoted fields may span lines; empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted field values. Empty values become null."""

    def parse_field(field: Column) -> Column:
        unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
        ),
        parse_field,
    )
