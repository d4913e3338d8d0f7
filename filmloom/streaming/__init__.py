"""Tables updated incrementally from streams of API calls and raw films.

Late rows are never dropped, and results are independent of arrival order and micro-batch boundaries.
"""
