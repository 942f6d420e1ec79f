"""Continuous cleansing and monitoring with Structured Streaming.

``feed`` reads messages; ``monitors``, ``invoices`` and ``new_codes`` transform them; and ``sinks``
writes the results exactly once, even when a query restarts from its checkpoint.
``inbox`` does the same for raw CSV files.
"""
