"""Models fitted and applied with Spark, using NumPy for computation on bounded-size chunks."""
