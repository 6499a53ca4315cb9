"""Readers and sinks: the invoice feed, CSV uploads, workbooks and results."""
