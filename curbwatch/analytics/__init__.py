"""Reports on the feeds, implemented as DataFrame transformations.

*Readings* and *events* are the rows of ``usable_readings`` and ``usable_events``; *weather* and
*traffic* are the raw feeds. Rows are not deduplicated unless a report says otherwise.
"""
