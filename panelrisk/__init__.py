"""panelrisk: vaccination coverage and outbreak-risk analytics on Spark.

The library turns landed CSV feeds of a country-by-year panel (measles
cases, first- and second-dose coverage) into a star schema, data checks,
a rule-based risk mart, lag/lead feature marts and a classifier, using
DataFrames, Spark SQL, Structured Streaming and MLlib.
"""

from panelrisk.settings import RiskRules, DEFAULT_RULES

__all__ = ["RiskRules", "DEFAULT_RULES"]
