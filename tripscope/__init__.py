"""tripscope: travel-diary analytics on Spark.

Trips recorded by study participants are resolved into three views (what the
traveller labelled, what was labelled or confidently predicted, and what the
phone sensed).  Every report is a DataFrame over those views, computed for each
calendar month and for all time in a single pass, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
