"""Sources (raw extracts, the vocabulary) and sinks (stored tables)."""

from wardline.sources.encounters import (
    MissingColumnError,
    as_text_extract,
    preview,
    raw_with_arrival,
    read_encounters,
    read_raw,
    require_columns,
    union_extracts,
)
from wardline.sources.sinks import write_kpi_results, write_table
from wardline.sources.vocabulary import Vocabulary, VocabularyError, load_code_map, validate

__all__ = [
    "MissingColumnError",
    "Vocabulary",
    "VocabularyError",
    "as_text_extract",
    "load_code_map",
    "preview",
    "raw_with_arrival",
    "read_encounters",
    "read_raw",
    "require_columns",
    "union_extracts",
    "validate",
    "write_kpi_results",
    "write_table",
]
