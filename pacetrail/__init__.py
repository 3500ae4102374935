"""pacetrail: activity analytics for wearable sensor events on Apache Spark.

Events from devices land as JSON-lines history files and on a message feed.
The library validates them, groups them into activity sessions, totals each
user's time per activity and area, publishes serving tables laid out for
lookup, and answers "who else does this activity in my area?".

Every operator is a function over DataFrames; batch jobs live in
``pacetrail.plans``, stream jobs in ``pacetrail.streaming`` and the
table-level entry points in ``pacetrail.queries`` (also runnable as
``python -m pacetrail <job> <folder>``).
"""
