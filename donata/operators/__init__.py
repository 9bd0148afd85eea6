"""DataFrame-to-DataFrame operators.

Column names default to those of the donations table; every operator takes
them as parameters so it applies to any table with an id, a time text, a
category and an amount.
"""
