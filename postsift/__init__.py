"""postsift: classify short social-media posts on Spark, in batch and on streams.

The package reads nested post JSON, cleans and tokenizes text, builds count,
n-gram, hashed, TF-IDF and Word2Vec features with ``pyspark.ml`` stages, trains
and tunes logistic regression, naive Bayes and random forest models, reports
their quality as tables, and scores a live stream whose best matches go to a
notification outbox.
"""

__version__ = "0.1.0"
