"""Lookup expressions for small, static code mappings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at


def translate(code: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up a code in ``mapping``, returning ``default`` for null or unmapped codes."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, code), lit(default))
