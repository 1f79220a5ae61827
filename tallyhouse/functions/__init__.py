"""Column expressions shared by the jobs.

They are Spark SQL strings rather than ``Column`` objects, so that rules and measures can be declared
as plain data before a SparkSession exists. All of them run inside the JVM.
"""
