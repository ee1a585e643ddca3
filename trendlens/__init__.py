"""trendlens: Spark jobs that measure coordinated activity in hashtag campaigns.

The package reads archives of posts collected per campaign ("trend"), cleans them and
computes the signals of artificial amplification: engagement totals, hashtag rankings,
posting cadence, copy-pasted texts and the accounts behind them, and audience overlap
between campaigns. Operators are lazy DataFrame functions; `trendlens.plans` wires them to
archive folders and writes result tables; `trendlens.streaming` runs the incremental jobs.
"""

__version__ = "0.1.0"
