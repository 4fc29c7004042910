"""tessera: batch reporting and machine-learning data work on Spark DataFrames.

The package turns trip records into revenue reports, cleans and encodes
tabular data for classifiers, draws exact reproducible samples and splits,
trains and tunes MLlib models, prepares image tables, and evaluates scored
runs. Every operator takes and returns DataFrames so that Spark plans,
partitions and shuffles the work.

Layout:
    sources/    readers for Parquet tables, monthly files, CSV with missing tokens, image files
    functions/  column expressions (money, dates, scores, seeded hashing)
    operators/  DataFrame -> DataFrame building blocks (cleaning, encoding, sampling, ...)
    plans/      end-to-end jobs, each a function of (spark, source_dir)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
