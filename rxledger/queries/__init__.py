"""Predefined queries and jobs over a directory of Parquet ledgers.

Each public function takes a SparkSession and the ``source`` directory, and returns a DataFrame. Many also
accept ``target``, the warehouse root path. Jobs publish to ``target``, defaulting to a new warehouse in
the cluster's shared scratch space. Dashboard, metric and reconciliation queries read the published
tables in ``target``, or compute their inputs from the ledgers if it is omitted.
"""
