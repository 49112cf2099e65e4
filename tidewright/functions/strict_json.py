"""JSON parsing that refuses text after the value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewright.functions import geometry as G

# Closes the array that a text is parsed in. A parser that stops early never gets to see it.
END_MARK = "end of value 7f3a9c51"


def parse_json_strictly(text: Column) -> Column:
    """The text as a variant; NULL unless it is one whole JSON value and nothing else.

    ``try_parse_json`` alone reads the first value and ignores what follows it.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))), "$", "array<variant>")

    def only(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.try_variant_get(F.get(found, 1), "$", "string") == END_MARK)
        return F.when(whole, F.get(found, 0))

    return G._bind(items, only)  # bound once: the text would be parsed for every mention of its items
