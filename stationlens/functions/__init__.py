"""Column expressions: everything here maps Columns to Columns and stays in the JVM."""

from stationlens.functions.parsing import (
    lenient_double,
    strip_whitespace,
    export_timestamp,
    is_plain_number,
)
