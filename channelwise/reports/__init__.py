"""Measures and reports built on the data model.

A ``sales`` argument accepts ``BusinessModel.sales`` or a stored fact table wrapped with ``Sales.of_fact``.
A ``users`` argument accepts ``BusinessModel.placed_users``, ``owned_users`` or the opportunities fact table.
"""
