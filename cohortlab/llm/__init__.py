"""Text-corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with its general interface and, below it, the
job that applies the operator to a whole corpus table with production
settings. Operators take DataFrames; jobs take ``(spark, source)`` like every
other job of the library.
"""
