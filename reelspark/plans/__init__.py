"""End-to-end jobs. Each takes a SparkSession and the folder that holds the
input tables (one Parquet file per table) and returns a DataFrame; jobs that
write output do so under the session's shared checkpoint folder."""
