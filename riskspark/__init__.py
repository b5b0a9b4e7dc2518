"""Risk, compliance and audit analytics on Spark.

The package turns the tables of a governance, risk and compliance portal
(risks, controls, risk-to-control mappings, users, roles and the audit log)
into Spark DataFrame jobs: scored risk registers and heatmaps, control
coverage per regulation, audit-log filtering, statistics and export,
access reviews, validated bulk changes that leave an audit record, and
streaming ingestion of the audit log.

Layout:

* ``sources``   -- declared schemas, typed reads, versioned snapshots, CSV export.
* ``functions`` -- column expressions shared by the jobs (scoring, labels, text).
* ``operators`` -- DataFrame-to-DataFrame building blocks, one module per area.
* ``plans``     -- composite jobs: screens, the dashboard, loads and replays.
* ``streaming`` -- Structured Streaming jobs over the audit log.
* ``jobs``      -- one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
