"""viewerlens: audience scoring for live-streaming channels on Apache Spark.

From periodic viewer-count samples of live channels the library works out how
steady each channel's audience stays across games (loyalty), how spread its
content is (variety), how much of its airtime goes to shooter or non-gaming
titles (content mix), and publishes one scorecard row per channel.

Layout:

* ``sources``   readers for the sample fact table, the dimensions and the
                genre lookup (Parquet, CSV, JDBC), plus the table sinks.
* ``functions`` column expressions: time windows, safe ratios, labels.
* ``operators`` generic DataFrame operators that know nothing about channels:
                shares and concentration, exact and approximate quantiles,
                fences, tiers, top-k pivots, gap sessions.
* ``plans``     the scoring jobs and reports built from the operators.
* ``streaming`` Structured Streaming jobs over arriving samples.
"""

from viewerlens.settings import ScoringSettings

__all__ = ["ScoringSettings"]
