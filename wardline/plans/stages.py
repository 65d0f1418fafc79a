"""The columns that each named cleaning stage publishes."""

from __future__ import annotations

from wardline.schema import BUSINESS_KEYS, DATE_COLUMNS, RAW_COLUMNS

_PARSED = (*RAW_COLUMNS, *(f"{c}_parsed" for c in DATE_COLUMNS))
_IDS = ("encounter_id", "patient_id")


def _lookup(column: str) -> tuple[str, tuple[str, ...]]:
    return "normalised_all", ("encounter_id", column, f"{column}_clean")


# Stage name: the CleaningRun property it reads, and its columns as SQL expressions.
STAGES: dict[str, tuple[str, tuple[str, ...]]] = {
    "standardised_text": ("standardised", RAW_COLUMNS),
    "parsed_dates": ("parsed", _PARSED),
    "spell_date_flags": ("spell_flags", (*_PARSED, "has_discharge_date", "is_discharge_on_or_after_admission")),
    "valid_spells": ("valid", _PARSED),
    "rejected_spells": ("rejected", (*RAW_COLUMNS, "reason")),
    "normalised_encounter_type": _lookup("encounter_type"),
    "normalised_department": _lookup("department"),
    "normalised_severity": _lookup("severity_level"),
    "normalised_diagnosis": _lookup("primary_diagnosis"),
    "normalised_admitted": _lookup("is_admitted"),
    "missing_category_flags": (
        "enriched",
        (
            *_IDS,
            "encounter_type_clean",
            "department_clean",
            "primary_diagnosis_clean",
            "severity_level_clean",
            "flag_missing_encounter_type",
            "flag_missing_department",
            "flag_missing_diagnosis",
            "flag_missing_severity",
        ),
    ),
    "imputed_categories": (
        "enriched",
        (*_IDS, "encounter_type_final", "department_final", "primary_diagnosis_final", "severity_level_final"),
    ),
    "recomputed_los": (
        "enriched",
        (
            *_IDS,
            "admission_date_parsed AS admission_date",
            "discharge_date_parsed AS discharge_date",
            "length_of_stay_days_final",
        ),
    ),
    "los_mismatch_flags": (
        "enriched",
        (*_IDS, "length_of_stay_days_int", "length_of_stay_days_final", "los_mismatch_flag"),
    ),
    "derived_admission": ("enriched", (*_IDS, "encounter_type_final", "is_admitted_final")),
    "admission_conflicts": (
        "admission_audit",
        (*_IDS, "encounter_type_final", "is_admitted_clean", "is_admitted_inconsistent_flag"),
    ),
    "kpi_eligibility_flags": (
        "enriched",
        (*_IDS, "is_admitted_final", "los_eligible_flag", "readmission_eligible_flag"),
    ),
    "duplicate_flags": ("duplicate_flags", (*BUSINESS_KEYS, "rn", "duplicate_row_flag")),
    "deduplicated_encounters": (
        "deduplicated_with_source",
        (*BUSINESS_KEYS, "source_length_of_stay_days", "source_loaded_at"),
    ),
    "duplicate_rows": ("duplicate_rows", (*BUSINESS_KEYS, "rn", "source_length_of_stay_days", "source_loaded_at")),
    "missing_id_flags": ("id_flags", (*BUSINESS_KEYS, "needs_synth_id_flag")),
    "missing_id_sequence": ("id_sequence", (*BUSINESS_KEYS, "seq_for_patient_day", "cnt_for_patient_day")),
    "synthetic_encounter_ids": (
        "synthetic",
        (*BUSINESS_KEYS, "encounter_id_clean", "encounter_id_was_synthetic_flag"),
    ),
}
