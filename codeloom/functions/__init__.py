"""Scalar SQL expression builders.

Each helper takes and returns Spark SQL expression strings, so helpers are composable, work in
``selectExpr``, ``where`` and ``spark.sql``, and always run inside the JVM.
"""
