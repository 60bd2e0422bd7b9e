"""souk: profiling and cleaning of marketplace tables as Spark DataFrame jobs.

The package is organised by what each part does:

* ``souk.sources``   -- reading tables (Parquet, CSV) with their input position,
                        and writing CSV safely.
* ``souk.functions`` -- column expressions: timestamps and durations, text rules,
                        category translation, rounding.
* ``souk.operators`` -- DataFrame-to-DataFrame operators: profiles, deduplication,
                        quantiles and Tukey fences, imputation helpers.
* ``souk.plans``     -- the cleaning jobs for the nine marketplace tables and the
                        reports built on them.
* ``souk.streaming`` -- the same cleaning rules applied to tables that arrive as
                        streams, with state kept in the checkpoint.

Every operator takes and returns a DataFrame and leaves the physical plan to
Catalyst; statistics stay inside the plan as small DataFrames or scalar
subqueries and are never collected to the driver.
"""

__version__ = "0.1.0"
