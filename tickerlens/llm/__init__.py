"""Training-data jobs for language models, over tables of documents.

Each module holds one operator: a function of DataFrames and parameters.
``queries`` wires the operators to tables on disk.  Code that runs inside
Python workers is shipped with its tasks, so executors need numpy and pyarrow
but not this package.
"""
