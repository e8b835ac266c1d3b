"""clickmart: an e-commerce clickstream warehouse built on PySpark.

Raw CSV drops (plain or zipped) become bronze text rows, a typed and
date-partitioned silver event log, a gold star schema of dimensions and
facts, report queries over it, and per-user training sets for churn and
purchase propensity.  Every transformation is a lazy DataFrame function;
only the jobs in :mod:`clickmart.plans` and :mod:`clickmart.streaming`
run actions and write tables.
"""

__all__ = ["schema", "session"]
