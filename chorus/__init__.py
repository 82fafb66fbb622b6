"""chorus: Spark-native analytics over the messaging activity of a social network.

The core question: for each group of a directory, how many messages did the average
member send, silent members counting as zero.  Around it the package offers readers
and writers for the log's CSV and JDBC forms, data-quality checks, graph analytics
over who-messaged-whom, approximate sketches, streaming maintenance of the reports,
and repeatable synthetic data generation, all as DataFrame-to-DataFrame functions.
"""

__version__ = "0.1.0"
