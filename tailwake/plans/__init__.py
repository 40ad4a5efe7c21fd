"""End-to-end jobs. Each takes a SparkSession and an input table directory, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to scratch space that lasts for the
lifetime of the application. Each module has a companion ``<module>_sql`` with reference queries in
DuckDB SQL, which the tests use to validate the job results.
"""
