"""riskweave: cohort risk modelling and retinal screening as Spark jobs.

The library profiles, cleans and encodes a patient cohort, segments it,
trains and evaluates risk classifiers, explains them, scores batches and
streams of requests with care rules, and prepares and grades tables of
retinal images. Every operator is a DataFrame transformation; statistics
that a later step needs (fills, fences, scales, vocabularies, centres)
are small aggregates computed on the cluster and kept as plain values.
"""

__version__ = "0.1.0"
