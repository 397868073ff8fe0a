"""Business reports. Each takes DataFrames of sales and customers and returns a DataFrame."""
