"""stratum: warehouse-style data work expressed as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers and writers for tables, landing folders and file layouts.
* ``functions`` -- column-level helpers (JSON shredding, hashing, text scoring).
* ``operators`` -- reusable DataFrame-to-DataFrame operators (windows, merges, checks).
* ``plans``     -- the named models of each project (trading, sales, documents, ...).
* ``streaming`` -- Structured Streaming jobs that keep those models current.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
