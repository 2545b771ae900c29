"""Dimensional model: transforms raw ERP and portal tables into facts and dimensions."""
