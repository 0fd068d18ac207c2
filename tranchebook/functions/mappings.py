"""Value mapping using small lookup tables from configuration."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(
    key: Column | str, mapping: Mapping, value_type: str = "string"
) -> Column:
    """Look up ``key`` in ``mapping`` by exact string match, returning null if not found.

    The mapping is embedded in the query plan as a single literal, so no join or broadcast is needed.
    """
    map_col = F.from_json(F.lit(json.dumps(dict(mapping))), f"map<string,{value_type}>")
    key = F.col(key) if isinstance(key, str) else key
    return F.try_element_at(map_col, key.cast("string"))
