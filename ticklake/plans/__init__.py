"""Named jobs: each takes a Spark session and a landing folder and returns a DataFrame."""
