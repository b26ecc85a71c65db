"""Named jobs over the passenger manifest, the listing feed and the model score logs.

Each job takes a Spark session and the folder that holds the input tables and
returns a DataFrame.
"""
