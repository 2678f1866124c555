"""rallyscope: serve-by-serve volleyball analytics on Spark.

The package turns raw scouting logs (one row per serve) into cleaned serve
tables, per-speed outcome rates, kernel-smoothed response curves, optimal
serve speeds, dashboard slices and point-win models.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so the plans stay inside Catalyst and whole-stage code generation.

Layout:

* ``sources``   - declared table schemas, readers, workbook landing.
* ``functions`` - column expressions: number parsing, rounding, labels.
* ``operators`` - reusable relational steps: dedupe, cleaning, profiles,
  smoothing, ranking, peaks, reshaping, slices, sampling, features.
* ``plans``     - end-to-end jobs, one function per published query.
* ``models``    - logistic regression (IRLS), stepwise AIC and LASSO with
  cross-validation, all driven by distributed aggregations.
* ``streaming`` - Structured Streaming versions of the upsert and cleaning
  jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "models", "streaming"]
