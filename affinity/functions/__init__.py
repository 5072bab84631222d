"""Row-level helpers: Spark SQL expressions and Arrow conversions."""
