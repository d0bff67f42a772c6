"""Operators: reports, views, lookups, routines, quality audits and write operators."""
