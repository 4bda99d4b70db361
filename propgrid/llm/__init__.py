"""Jobs for building language-model training data: filters, duplicates, archives, scoring and packing.

Operators take DataFrames and general parameters; ``queries`` holds the jobs over the tables of a folder.
"""
