"""Job-market and data quality reports. Each takes and returns DataFrames."""
