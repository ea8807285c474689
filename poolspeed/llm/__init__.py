"""Text corpus preprocessing for language-model training.

Each public module provides one operator that reads DataFrames and produces DataFrames or files.
``kernels`` contains the array code that runs on executors, and ``queries`` applies the operators to
a directory of tables. Nothing else in the library depends on this package.
"""
