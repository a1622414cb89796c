"""Star-schema warehouse for monthly shop extracts, built on Spark DataFrames."""
