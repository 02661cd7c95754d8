"""dimwright: dimensional modelling and reporting on Spark DataFrames.

The library turns a flat phone-catalogue feed into a de-duplicated star schema
with dense surrogate keys, checks key, type and length constraints as
distributed jobs, and runs catalogue and workforce reports over the results.

Packages:

* ``sources``   - declared schemas, table readers and the versioned table store.
* ``functions`` - column expressions (bins, labels, safe ratios, exact means).
* ``operators`` - reusable DataFrame operators (keys, ranks, joins, checks,
  scaling, aggregates).
* ``plans``     - the star-schema build, the reports and the check jobs.
* ``streaming`` - incremental fact ingestion and a running brand summary.
"""

__version__ = "0.1.0"
