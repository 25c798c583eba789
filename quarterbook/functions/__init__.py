"""Scalar expression builders. Each takes and returns SQL strings for ``selectExpr``, ``where`` or ``spark.sql``."""
