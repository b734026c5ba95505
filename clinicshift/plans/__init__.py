"""Named jobs over a folder of staged exports.

Every public function here takes ``(spark, root)`` -- a session and the
folder holding the exports -- plus keyword parameters, and returns a lazy
DataFrame.  Jobs that write (publishing, audits, the full run) act when
called and return what they wrote.
"""
