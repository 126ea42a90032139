"""Spark SQL expression builders.

Each function takes and returns SQL strings for ``selectExpr``, ``where`` or ``functions.expr``. A crash report
contains several hundred expressions, and a string reaches the JVM in one call whereas ``Column`` objects need
one per operator. Values that come from data or user input are bound with ``functions.lit`` instead.
"""
