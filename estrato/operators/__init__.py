"""Table operators: functions from DataFrames to a DataFrame, column names as arguments."""
