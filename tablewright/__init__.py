"""tablewright: Spark-native data preparation, modelling and evaluation jobs.

The package is organised by the kind of work a job does:

- ``sources``   reading tables, ingest with quarantine, writing results
- ``functions`` Column-level expressions (hash draws, bins, text cleaning, vectors)
- ``operators`` DataFrame-to-DataFrame building blocks (profiling, cleaning,
  encoding, sampling, ranking, evaluation, similarity search, image math, models)
- ``plans``     end-to-end jobs over the project tables, one function per job
- ``streaming`` Structured Streaming scorers
"""

__version__ = "0.1.0"
