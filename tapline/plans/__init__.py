"""Retail business logic, implemented as DataFrame transformations.

These functions write no output tables, but some trigger Spark jobs when called, to detect hot keys
or to materialize a result that is read several times.
"""
