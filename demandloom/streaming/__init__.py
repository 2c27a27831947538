"""Tables updated incrementally from streams of CSV lines and stock reports.

Corrections can arrive years late and must still be applied, so no watermark drops late data. The
required state is either stored in tables or bounded per series, so streaming state never grows
over time. Results are independent of arrival order, batch size, duplicate delivery and restarts.

By default a job processes the backlog and returns. Given a trigger interval `every`, it runs until
stopped.
"""
