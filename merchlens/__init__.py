"""Merchant purchase analytics on Spark.

The package prepares raw card purchases and the merchant registry, and answers
business questions about them with lazy DataFrame plans:

* ``functions``  column expressions: wall-clock parsing, exact money, the
  installment risk model, sales-band ranks.
* ``sources``    declared schemas, readers, CSV sinks, delivery loading and
  quarantine.
* ``operators``  column-agnostic building blocks: keep-best-per-key,
  dense top-k, shares within a group, null-safe key differences, sketches.
* ``plans``      the analyses themselves, each a ``DataFrame -> DataFrame``
  function, plus the jobs that read a data folder and run them.
* ``streaming``  Structured Streaming versions of the delivery jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
