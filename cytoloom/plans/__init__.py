"""The loads, checks and analyses.

Each module has functions from DataFrames to DataFrames and, at its end, ``<name>_job`` functions that
take a session and a data folder, read the inputs, write any outputs and return the result.
"""
