"""Ready-to-run jobs for a wholesaler's tables. Each takes a SparkSession and the input data directory.

Jobs that write output accept an `output_dir`, which defaults to a new directory under
`output_root`. The `*_sql` modules provide DuckDB reference queries to cross-check jobs with exact results.
"""
