"""Structured Streaming jobs that incrementally update stored tables as records, requests and files arrive.

Each job processes the data added to its input tables since its last run with the same ``output_root``, and returns
the current contents of its output table.
"""
