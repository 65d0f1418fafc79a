"""wardline: hospital encounter cleaning and KPI jobs on Spark.

The package turns a dirty extract of hospital encounters (one flat row per
attendance or admission) into a cleaned, deduplicated *silver* table, a
reporting-year *gold* table with helper flags, and ten operational KPIs
(volume, admissions, length of stay, acuity, departments, diagnoses and
30-day readmissions), plus profiling, audit and reporting jobs.

Layout:

* ``functions``  column expressions (text standardising, date parsing,
  number formatting) that stay inside Spark's generated code.
* ``sources``    readers for the raw extracts and the category vocabulary,
  and table writers.
* ``operators``  ``DataFrame -> DataFrame`` steps of the cleaning flow, the
  KPI measures and the reports.
* ``plans``      whole jobs composed from operators (cleaning, KPI results,
  incremental silver maintenance, exports).
* ``streaming``  Structured Streaming jobs that keep silver, KPIs and daily
  activity current as raw rows arrive.
* ``jobs``       one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
