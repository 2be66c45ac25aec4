"""Security-audit reports over a data platform's usage views, as Spark jobs.

Subpackages: ``sources`` (typed reads of the seven audit tables),
``functions`` (column helpers), ``operators`` (the reports and the role
hierarchy), ``plans`` (ready-to-run jobs, report suites, SQL reports, writes)
and ``streaming`` (ingest, monitors, alerts and merges).
"""

__version__ = "0.1.0"
