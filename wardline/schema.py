"""Column names, vocabularies of fixed values and published schemas."""

from __future__ import annotations

import datetime

# The eleven columns every raw encounter extract must carry.
RAW_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_date",
    "admission_date",
    "discharge_date",
    "encounter_type",
    "department",
    "primary_diagnosis",
    "severity_level",
    "is_admitted",
    "length_of_stay_days",
)

# Arrival timestamp of a raw row; optional, used only to order ties.
LOADED_AT = "loaded_at"

# Raw columns that are lower-cased when standardised (identifiers,
# categories and the admitted flag). Dates and length of stay keep case.
LOWERCASE_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_type",
    "department",
    "primary_diagnosis",
    "severity_level",
    "is_admitted",
)

DATE_COLUMNS = ("encounter_date", "admission_date", "discharge_date")

# The fixed "raw order" of rows, used for every tie-break: the raw values
# of these columns, ascending, nulls last.
RAW_ORDER_COLUMNS = (
    "patient_id",
    "encounter_date",
    "admission_date",
    "discharge_date",
    "encounter_id",
    "encounter_type",
    "department",
    "primary_diagnosis",
    "severity_level",
    "is_admitted",
    "length_of_stay_days",
    "loaded_at",
)

# Category columns looked up in the vocabulary, and the placeholder that an
# unmatched value receives.
CATEGORY_COLUMNS = ("encounter_type", "department", "primary_diagnosis", "severity_level")
PLACEHOLDERS = {
    "encounter_type": "Unknown_Encounter",
    "department": "Unknown_Department",
    "primary_diagnosis": "Unknown_Diagnosis",
    "severity_level": "Unknown_Severity",
}
VOCABULARY_DOMAINS = CATEGORY_COLUMNS + ("is_admitted",)

# Encounter types that count as an admission, and those that do not.
ADMITTED_TYPES = ("Inpatient", "Observation")
NOT_ADMITTED_TYPES = ("Emergency", "Outpatient")
# Severities that count as high acuity.
HIGH_ACUITY_LEVELS = ("High", "Critical")
EMERGENCY_TYPE = "Emergency"

# Default reporting period of gold: [start, end).
PERIOD_START = datetime.date(2025, 1, 1)
PERIOD_END = datetime.date(2026, 1, 1)

# Days within which a new admission counts as a readmission.
READMISSION_DAYS = 30

# Business keys of deduplication, in the order silver publishes them.
SILVER_COLUMNS = (
    "encounter_id",
    "patient_id",
    "encounter_date",
    "encounter_type",
    "admission_date",
    "discharge_date",
    "department",
    "primary_diagnosis",
    "severity_level",
    "is_admitted",
    "length_of_stay_days",
)
BUSINESS_KEYS = SILVER_COLUMNS

SILVER_SCHEMA = (
    "encounter_id string, patient_id string, encounter_date date, encounter_type string, "
    "admission_date date, discharge_date date, department string, primary_diagnosis string, "
    "severity_level string, is_admitted int, length_of_stay_days int"
)
GOLD_FLAG_COLUMNS = ("los_eligible_flag", "readmission_eligible_flag", "is_high_acuity", "is_emergency")
KPI_SCHEMA = "kpi_name string, kpi_value string, kpi_key string"
