"""Queries over a folder of tables: each takes (spark, folder) and returns a DataFrame.

These are the named jobs of the package; each reads the tables it needs from the
folder and delegates the work to the operators.
"""
