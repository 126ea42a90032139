"""Predefined queries that run each analysis and job with default settings, called as ``query(spark, folder)``.

``folder`` contains the input tables. Queries that write output use a new directory under the session's shared folder.
``sql/`` contains reference SQL implementations of most queries, which the tests compare with the Spark results.
"""
