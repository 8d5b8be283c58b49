"""DataFrame -> DataFrame operators.

Each operator is a plain function of input DataFrames and parameters; the
same function serves batch and, where Spark allows, streaming input.  The
``*_SQL`` constants beside them state each result in DuckDB SQL over tables
registered under their own names; the test-suite compares the two.
"""
