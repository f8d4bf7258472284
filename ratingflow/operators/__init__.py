"""DataFrame-to-DataFrame operators. They work on tables and, where Spark's
streaming model allows (no global ranking), on streams."""
