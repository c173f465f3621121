"""bankflow: retail-bank batch and streaming jobs as Spark DataFrame programs.

The package is organised by role:

* ``bankflow.sources``   - table schemas, readers, the transaction feed's current
  versions, ingestion with quarantine and versioned snapshot publishing.
* ``bankflow.functions`` - Column-level helpers (phone cleaning, Luhn check, calendar
  days, truncating money arithmetic, deterministic hash draws).
* ``bankflow.operators`` - DataFrame-to-DataFrame operators: reports, fraud and state
  rules, bulk money operations, ordered settlement, data-quality checks, approximate
  analytics, graph analytics, models and synthetic data.
* ``bankflow.plans``     - runnable jobs that read a folder of bank tables, run an
  operator and (for the jobs that change state) write the next table versions.
* ``bankflow.streaming`` - Structured Streaming forms of the rules and summaries.
"""

from bankflow.policy import Policy

__all__ = ["Policy"]
