"""recordflow: load loose record files into typed tables and report on them with Spark.

Every operator is a function from DataFrames to DataFrames that Spark plans and runs;
paths and parameters are arguments, and no operator collects data to the driver.
"""

__version__ = "0.1.0"
