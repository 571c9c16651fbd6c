"""Jobs over a data folder, each taking (spark, folder) and returning a DataFrame."""
