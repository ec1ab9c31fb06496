"""conflux: Spark jobs that load messy commerce feeds and reconcile them.

Sub-packages:

* ``sources``   - readers for the raw tables and for files landed by other systems
* ``functions`` - column expressions (SKU, status, money, time, text parsing)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - the named jobs, each a function of ``(spark, root)``
* ``streaming`` - Structured Streaming versions of the continuous jobs
"""

__all__ = ["session"]
