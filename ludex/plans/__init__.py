"""Whole jobs over a folder of stored and landed tables.

Each public function takes ``(spark, folder)`` (plus keyword parameters with
defaults) and returns a DataFrame.  Jobs that update a table write it under the
session's shared checkpoint folder and return what they read back.
"""
