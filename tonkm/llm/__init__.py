"""Operators for preparing language-model training text on Spark.

Each module holds one operator with its own general interface;
``tonkm.llm.queries`` applies them to a folder of tables.
"""
