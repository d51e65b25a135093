"""cardlens: a Spark-native pipeline that compares credit-card application scorecards.

Daily drops of five raw feeds (applications, accounts, transactions, payments,
delinquency) are checked against a rule set, staged with lineage, deduplicated
into typed clean tables, joined into a per-application performance fact and
reported as KPIs that set the ``pilot`` scorecard against the ``existing`` one.

Every step is a function from DataFrames to DataFrames built on Spark SQL
built-ins; reading and writing happen only at the edges (``sources`` and
``plans``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
