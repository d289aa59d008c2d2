"""Column functions for selecting HTML elements.

Spark's ``xpath`` requires well-formed XML, which real pages are not, so this step runs as an Arrow UDF. The
UDF only extracts raw values; native Column functions interpret them downstream.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pictrawl.functions.markup import FIRST_TEXT, TEXT, Document, Rule

__all__ = ["FIRST_TEXT", "TEXT", "Rule", "select", "select_by_site"]


def select(html: Column, rules: Mapping[str, Rule]) -> Column:
    """Return a struct with one array per rule, holding the values of the matching elements in document order."""
    return select_by_site(html, F.lit(""), {"": rules})


def select_by_site(
    html: Column, site: Column, rules_by_site: Mapping[str, Mapping[str, Rule]]
) -> Column:
    """Like ``select``, but look up each row's rules by ``site``. Each page is parsed once for all its rules."""
    rule_names = list(
        dict.fromkeys(name for rules in rules_by_site.values() for name in rules)
    )
    arrow_type = pa.struct([(name, pa.list_(pa.string())) for name in rule_names])

    def match_page(page: bytes | None, site_name: str) -> dict | None:
        if page is None or site_name not in rules_by_site:
            return None
        document = Document(page.decode(errors="replace"))
        return {
            name: document.values(rule)
            for name, rule in rules_by_site[site_name].items()
        }

    def select_elements(pages: pa.Array, sites: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match_page, pages.to_pylist(), sites.to_pylist())), arrow_type
        )

    spark_type = StructType(
        [StructField(name, ArrayType(StringType())) for name in rule_names]
    )
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it into filters and parse each page twice.
    return F.arrow_udf(select_elements, spark_type).asNondeterministic()(
        html.cast("binary"), site
    )
