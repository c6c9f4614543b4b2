"""skyfence: airspace grid ETL, polygon dissolve and spatial lookups on Spark DataFrames.

The package turns a paged GeoJSON feed of altitude-ceiling grid cells into
cell, airport and link tables, dissolves adjacent cells into restriction
zones, and answers "which restrictions apply here" for one point or for
whole tables and streams of requests.  Every operator is a function from
DataFrames to DataFrames; nothing is collected to the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
