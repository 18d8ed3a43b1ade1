"""Reusable DataFrame operators: checked joins, filters, quantiles, ranks, pairs."""
