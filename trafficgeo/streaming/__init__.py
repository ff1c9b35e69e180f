"""Structured Streaming jobs over simulator output arriving as files.

Every job reads a folder of arriving files with the declared schema, keeps its progress in a
checkpoint folder, and runs until the files present have been processed
(``trigger(availableNow=True)``), so it can be stopped and started again at any time; the same
code runs continuously with a processing-time trigger instead.
"""
