"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from wardline.functions.dates import parse_dmy, utc_date
from wardline.functions.numbers import kpi_text, rounded, safe_int
from wardline.functions.text import as_text, standard_text, strip_spaces

__all__ = [
    "as_text",
    "kpi_text",
    "parse_dmy",
    "rounded",
    "safe_int",
    "standard_text",
    "strip_spaces",
    "utc_date",
]
