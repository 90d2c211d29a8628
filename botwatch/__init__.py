"""botwatch: find bot traffic in click logs with Spark.

Every operator is a ``DataFrame -> DataFrame`` transform built from Spark's
own DataFrame functions, so the same code serves batch tables and
Structured Streaming inputs.  The package is laid out as:

* ``config``      -- event schemas and detector rule profiles
* ``sources``     -- table, JSON line, CSV and Kafka record readers
* ``functions``   -- column expressions (ratios, formatting, parsing)
* ``operators``   -- windowing, features, rules, ranking, blocklist state
* ``plans``       -- ready-made queries over a folder of tables
* ``streaming``   -- streaming detector jobs and idempotent sinks
"""

from botwatch.config import DSTREAM, STRUCTURED, TEST, RuleProfile

__all__ = ["RuleProfile", "STRUCTURED", "DSTREAM", "TEST"]
