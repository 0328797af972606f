"""loglens: batch and streaming analytics for service request logs on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function made from built-in
Spark expressions, so Catalyst can prune columns, push filters to the scan and
keep work inside whole-stage code generation.  Job runners in
:mod:`loglens.plans` wire the operators to stored tables and write results.
"""

__version__ = "0.1.0"
