"""riskframe: credit-risk analytics on Spark DataFrames.

Profiles and cleans loan applications, rolls one-to-many credit histories up to
one row per applicant, ranks features by Weight of Evidence, Information Value
and mutual information, imputes, encodes, rebalances, trains and tunes
classifiers against a lender payoff metric, and scores applicants in batch or
as a stream with peer-group comparisons and refusal reasons.

Subpackages:

- ``sources``: declared schemas, table loading with NaN normalisation, ingest.
- ``functions``: column expressions (flags, ratios, placeholders, stand-in model).
- ``operators``: DataFrame-to-DataFrame building blocks (rollups, ranks,
  profiling, statistics, binning, preparation, resampling, outliers).
- ``ml``: MLlib estimators, evaluators, tuning, persistence and explanations.
- ``plans``: end-to-end jobs over a folder of tables, one function per report.
- ``streaming``: Structured Streaming scoring of prediction requests.
"""

__version__ = "0.1.0"
