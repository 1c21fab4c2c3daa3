"""Table loads, filters, aggregates and rankings over DataFrames."""
