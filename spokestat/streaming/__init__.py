"""Structured Streaming jobs over the live trip feed.

Every transformation here is a plain DataFrame function that works on a
streaming frame and on a static one alike; the static form is how the jobs
are tested (a stream must end where one batch over all its input ends) and
how the named queries report over the recorded feed.
"""
