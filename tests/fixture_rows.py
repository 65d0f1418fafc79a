"""Hand-worked encounter rows covering the main cleaning branches.

The rows are made up for the tests. Each is annotated with its expected
fate in ``EXPECTED``; the KPI values were worked out by hand.
"""

from __future__ import annotations

RAW_SCHEMA = (
    "encounter_id string, patient_id string, encounter_date string, admission_date string, "
    "discharge_date string, encounter_type string, department string, primary_diagnosis string, "
    "severity_level string, is_admitted boolean, length_of_stay_days int"
)

ROWS = [
    ("E01", "P1", "02-01-2025", "02-01-2025", "06-01-2025", "Inpatient", "Surgery", "Hip_Fracture", "High", True, 4),
    (" e01 ", "p1", "02-01-2025", "02-01-2025", "06-01-2025", "IN-PATIENT", "general_surgery", "hip fracture", "HIGH", True, 9),
    ("E03", "P1", "05-02-2025", "05-02-2025", "07-02-2025", "obs", "gen_med", "pnumonia", "med", False, 2),
    ("E04", "P1", "10-03-2025", "10-03-2025", "20-03-2025", "in patient", "i.c.u.", "cva", "crit", True, None),
    ("E05", "P1", "15-03-2025", "15-03-2025", "16-03-2025", "Inpatient", "Cardiology", "Heart_Failure", "Low", True, 1),
    ("E06", "P1", "16-03-2025", "16-03-2025", "19-03-2025", "Inpatient", "Cardiology", "chest pain", "Low", True, 3),
    (None, "P2", "01-04-2025", "01-04-2025", "01-04-2025", "emerg.", "a & e", "Chest_Pain", "Low", True, 0),
    (None, "P2", "01-04-2025", "01-04-2025", "01-04-2025", "out patient", "paeds", "misc", None, False, 0),
    (None, "P2", "01-04-2025", "01-04-2025", "01-04-2025", "emerg.", "a & e", "Chest_Pain", "Low", True, 0),
    ("  ", "P3", "7-4-2025", "7-4-2025", "7-4-2025", "emergancy", "ae", "Infection", "High", False, 0),
    ("E11", "P3", "07-04-2025", "07-04-2025", "07-04-2025", "Emergency", "A&E", "Infection", "Medium", False, 0),
    ("E12", "P4", "01-05-2025", "01-05-2025", None, "Outpatient", "Surgery", "Other", "Low", False, None),
    ("E13", "P4", "10-05-2025", "10-05-2025", "08-05-2025", "Inpatient", "Surgery", "Other", "Low", True, 2),
    ("E14", "P4", "20-02-2025", "20-02-2025", "31-02-2025", "Inpatient", "Surgery", "Other", "Low", True, 11),
    ("E15", "P4", "01-06-2025", None, "04-06-2025", "Inpatient", "Surgery", "Infection", "Critical", True, 3),
    ("E16", "P5", "28-12-2024", "28-12-2024", "31-12-2024", "Inpatient", "t&o", "diabetees", "Low", True, 3),
    ("E17", "P5", "01-01-2025", "01-01-2025", "07-01-2025", "Inpatient", "Surgery", "Stroke", "High", True, 6),
    ("E18", "P6", "01-01-2026", "01-01-2026", "01-01-2026", "Outpatient", "gen medicine", "c.o.p.d", "Low", False, 0),
    (None, "P6", "2025-07-01", "01-07-2025", "01-07-2025", "Outpatient", "Cardiology", "Other", "Low", False, 0),
    ("E20", "P7", "31-12-2025", "31-12-2025", "31-12-2025", "day case", "Oncology", "Asthma", "severe", None, None),
    ("E11", "P3", "07-04-2025", "07-04-2025", "07-04-2025", "Emergency", "Cardiology", "Infection", "Low", False, 0),
    (None, None, "01-08-2025", " ", "01-08-2025", "Outpatient", None, "Other", "Low", False, None),
]

# Expected KPI rows: (kpi_name, kpi_value, kpi_key).
EXPECTED_KPIS = [
    ("kpi_1", "14", None),
    ("kpi_2", "0.5", None),
    ("kpi_3", "4.333", None),
    ("kpi_4", "3.5", None),
    ("kpi_5", "0.357143", None),
    ("kpi_6", "0.285714", None),
    ("kpi_7", "10.0", "ICU"),
    ("kpi_8", "0.214286", "A&E"),
    ("kpi_9", "4", "Infection"),
    ("kpi_9", "2", "Chest_Pain"),
    ("kpi_9", "2", "Other"),
    ("kpi_10", "0.333333", None),
]

# Gold rows by final encounter ID with their final length of stay.
EXPECTED_GOLD = [
    ("e01", 4),
    ("e03", 2),
    ("e04", 10),
    ("e05", 1),
    ("e06", 3),
    ("p22025040101", 0),
    ("p22025040102", 0),
    ("p320250407", 0),
    ("e11", 0),
    ("e15", None),
    ("e17", 6),
    ("e20", 0),
    ("e11", 0),
    (None, None),
]
