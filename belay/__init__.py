"""belay: customer and revenue analytics for membership businesses, on Spark.

The package turns landed payment, membership, visit, messaging and party
records into a categorized revenue ledger, resolved identities, household
and social graphs, consent state, rule-based audiences and reports.

Layout:

* ``sources``   -- declared schemas, readers for landed tables, versioned sinks
* ``functions`` -- column expressions (contacts, dates, keywords, hashing)
* ``operators`` -- reusable DataFrame operators (dedupe, upsert, band and
  as-of joins, similarity join, interval sweeps, forest roots)
* ``plans``     -- the jobs, grouped by subject; each takes a SparkSession and
  the folder holding the landed tables
* ``streaming`` -- Structured Streaming twins of the incremental jobs
"""

__version__ = "0.1.0"
