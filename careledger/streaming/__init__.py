"""Structured Streaming jobs that update stored tables as rows arrive.

Invoices are backdated by months and changes arrive days out of order, so no job uses a watermark and
late data is never dropped. An alert is retracted if a late row invalidates it.
"""
