"""cohortlab: cohort extraction and temporal labelling on Spark DataFrames.

The library turns a set of related clinical event tables into a
machine-learning database: it selects a patient cohort, cuts every related
table down to it, cleans types and keys, embeds images with a supplied model,
labels each observation by what happens in a time window after it, splits the
result chronologically and scores binary and ranked predictions.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except bounded summaries (cut-off times, histogram
totals of a bounded number of buckets).
"""

__version__ = "0.1.0"
