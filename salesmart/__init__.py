"""Sales-pipeline and installed-base reporting on Spark.

Reports over a register of service and sales calls (leads, opportunities,
wins, losses, revenue legs, lead sources) and over installed machines
(age since last check, warranty in force, servicing dealer, customer
contact), for every tenant at once, expressed as DataFrame plans.

Layout:
  sources/    declared schemas and table readers, clean-table loaders
  functions/  column expressions: predicates, labels, buckets, amounts
  operators/  reusable relational building blocks (equipment match,
              amount legs, multi-mode summaries, shares, lookups, scope,
              sketches, connected components)
  plans/      the reports themselves and the jobs built from them
  streaming/  Structured Streaming versions of the call loaders and counts
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
