"""DataFrame -> DataFrame building blocks for series curation, features and models.

Series operators take ``keys`` (the series key columns, possibly empty) and
``ts`` (a ``timestamp_ntz`` column). Windows are partitioned by the keys and
ordered by time, so each series is handled by one task and different series
spread over the cluster.
"""
