"""Ready-to-run jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with reference queries in
plain DuckDB SQL, written independently of the Spark code; the tests compare their results.
"""
