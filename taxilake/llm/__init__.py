"""Text operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface and, below it, the
function that applies the operator with production settings to a folder of tables.
"""
