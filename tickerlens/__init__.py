"""tickerlens: market analytics as composable Spark DataFrame jobs.

Three families of work share one package:

* prices: technical indicators over daily bars, a five-vote buy/sell signal,
  a training table and one linear price model per symbol;
* fundamentals: balance-sheet ratios and two screens over annual filings;
* posts: social statuses turned into a deduplicated, sentiment-tagged post
  store, hourly sentiment counts and word rankings per tracked cashtag.

Operators are ``DataFrame -> DataFrame`` functions in ``tickerlens.operators``;
``tickerlens.plans`` wires them to tables on disk; ``tickerlens.streaming``
holds the Structured Streaming jobs.
"""

__version__ = "0.1.0"
