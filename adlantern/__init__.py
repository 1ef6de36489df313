"""adlantern: advertising attribution on Spark.

Given a log of user events and a log of ad impressions, the library removes
accidental repeat events with an anchored gap rule, marks the events that
happened once the user had seen an ad of the same advertiser, and reports
attributed events and unique users per advertiser and event type.

Every step is a ``DataFrame -> DataFrame`` function built on the public
PySpark API; only sinks run actions.
"""

from adlantern.schemas import EVENT_COLUMNS, IMPRESSION_COLUMNS, KEY, PAIR

__all__ = ["EVENT_COLUMNS", "IMPRESSION_COLUMNS", "KEY", "PAIR"]
