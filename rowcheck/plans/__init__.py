"""Jobs over the taxi quality tables and the line-item example. Each public
job takes a Spark session and the folder holding the input tables and
returns a DataFrame."""
