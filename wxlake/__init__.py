"""wxlake: daily weather-station data on Spark.

Reads yearly observation files and fixed-width station catalogs, keeps them
in a Parquet lake partitioned by file year and country, loads catalog tables,
and builds temperature, precipitation, coverage and data-quality reports with
DataFrame and Spark SQL operations.

Importing the package starts no session and changes no session setting; every
function takes the caller's ``SparkSession`` or DataFrames.
"""

__all__ = ["schemas"]
