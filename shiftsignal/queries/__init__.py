"""Prebuilt jobs that take a SparkSession and a directory of input tables and return a DataFrame.

Jobs never modify the input directory. Those that write output use a new warehouse in the cluster's
shared scratch directory and return the written rows. To persist results, use ``shiftsignal.plans``
with your own warehouse. The files in ``sql`` are independent reference queries for the tests.
"""
