"""Built-in queries. Each takes a SparkSession and a data folder, and returns a DataFrame.

Queries that write tables use a temporary database. To persist the tables, call the underlying job
with your own database.
"""
