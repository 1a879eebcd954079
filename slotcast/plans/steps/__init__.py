"""Individual forecast pipeline steps exposed as standalone jobs.

Use them to inspect intermediate tables when debugging a forecast. They call the same operators as the full jobs.
"""
