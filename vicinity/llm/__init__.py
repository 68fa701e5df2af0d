"""Operators that prepare large text and embedding collections for model training.

Each module holds one operator with its general interface and the function of
(spark, folder of tables) that applies it to a whole table.  Nothing outside
this package imports it.
"""
